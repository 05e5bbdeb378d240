SELECT manufacturer_key, program_year, count(*) AS payments, coalesce(sum(amount_usd), 0) AS total_usd
FROM {{described_payments}}
WHERE is_high_scrutiny
GROUP BY ALL
