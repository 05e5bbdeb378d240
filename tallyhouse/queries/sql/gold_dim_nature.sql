SELECT DISTINCT sha256(nature_of_payment) AS nature_sk, nature_of_payment, is_high_scrutiny
FROM {{described_payments}}
WHERE nature_of_payment IS NOT NULL
