WITH stricter AS (
    WITH policy AS (SELECT 2.5 AS unusual_deviations, 10000 AS heavy_fees_usd)
    FROM {{risk_scores}}
)
SELECT
    standard.risk_band AS old_band,
    stricter.risk_band AS new_band,
    count(*) AS payments,
    coalesce(sum(stricter.amount_usd), 0) AS total_usd
FROM {{standard_risk_scores}} AS standard
JOIN stricter ON standard.payment_id IS NOT DISTINCT FROM stricter.payment_id
GROUP BY ALL
