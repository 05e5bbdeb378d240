SELECT
    sha256(recipient_key || '||' || coalesce(manufacturer_key, '~')) AS relationship_sk,
    recipient_key,
    manufacturer_key,
    count(*) AS payments,
    coalesce(sum(amount_usd) FILTER (payment_category = 'GENERAL'), 0) AS general_usd,
    coalesce(sum(amount_usd) FILTER (payment_category = 'RESEARCH'), 0) AS research_usd,
    min(payment_date) AS first_payment_date,
    max(payment_date) AS last_payment_date
FROM {{described_payments}}
GROUP BY ALL
