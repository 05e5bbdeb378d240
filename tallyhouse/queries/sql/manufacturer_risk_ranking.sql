SELECT
    program_year,
    row_number() OVER (PARTITION BY program_year ORDER BY exposure_usd DESC, manufacturer_key NULLS FIRST) AS risk_rank,
    * EXCLUDE (program_year)
FROM (
    SELECT
        program_year,
        manufacturer_key,
        count(*) AS payments,
        count(*) FILTER (risk_score > 0) AS flagged_payments,
        count(*) FILTER (risk_band = 'high') AS high_risk_payments,
        coalesce(sum(amount_usd), 0) AS total_usd,
        coalesce(round(sum(abs(amount_usd)::DECIMAL(30, 2) * risk_score * 0.01), 2), 0) AS exposure_usd
    FROM {{standard_risk_scores}}
    GROUP BY ALL
)
