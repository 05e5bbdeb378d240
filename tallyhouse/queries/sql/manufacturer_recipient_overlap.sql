WITH engaged AS MATERIALIZED (
    SELECT manufacturer_key, recipient_key, count(*) OVER (PARTITION BY manufacturer_key) AS recipients
    FROM {{described_payments}}
    WHERE is_high_scrutiny AND is_known AND manufacturer_key IS NOT NULL
    GROUP BY manufacturer_key, recipient_key
)
SELECT
    a.manufacturer_key AS manufacturer_a,
    b.manufacturer_key AS manufacturer_b,
    a.recipients AS recipients_a,
    b.recipients AS recipients_b,
    count(*) AS shared_recipients,
    count(*) / (a.recipients + b.recipients - count(*)) AS overlap
FROM engaged a JOIN engaged b ON a.recipient_key = b.recipient_key AND a.manufacturer_key < b.manufacturer_key
GROUP BY 1, 2, 3, 4
