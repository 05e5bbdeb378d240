WITH policy AS (SELECT 3.0 AS unusual_deviations, 25000 AS heavy_fees_usd)
FROM {{risk_scores}}
