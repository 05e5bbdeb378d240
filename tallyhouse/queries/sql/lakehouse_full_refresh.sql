WITH gnrl_payments AS MATERIALIZED {{published_general}},
rsrch_payments AS MATERIALIZED {{published_research}},
gates AS MATERIALIZED {{gate_outcomes}},
stages AS (
    SELECT 'landing' AS stage, 'succeeded' AS status, count(*) AS row_count FROM {{land_source_files}}
    UNION ALL SELECT 'bronze_general_load', 'succeeded', count(*) FROM gnrl_payments
    UNION ALL SELECT 'bronze_research_load', 'succeeded', count(*) FROM rsrch_payments
    UNION ALL BY NAME
    SELECT gate AS stage, status, row_count, checks_passed, checks_failed FROM gates
    UNION ALL BY NAME
    SELECT
        if(gate = 'gate_gold_fact', 'gold_star_schema', 'silver_payments') AS stage,
        if(status = 'skipped', 'skipped', 'succeeded') AS status,
        row_count,
        (SELECT coalesce(sum(amount_usd), 0) FROM {{silver_payments}}) AS total_usd
    FROM gates
    WHERE gate IN ('gate_silver_payments', 'gate_gold_fact')
)
FROM stages WHERE status <> 'skipped'
UNION ALL BY NAME
SELECT stage, status FROM stages WHERE status = 'skipped'
