WITH all_general AS MATERIALIZED (FROM gnrl_payments UNION ALL BY NAME FROM {{published_general}}),
all_research AS MATERIALIZED (FROM rsrch_payments UNION ALL BY NAME FROM {{published_research}}),
gates AS MATERIALIZED (
    WITH gnrl_payments AS (FROM all_general), rsrch_payments AS (FROM all_research) FROM {{gate_outcomes}}
),
stars AS (
    SELECT 'run-1' AS served_run_id, count(*) AS fact_rows, coalesce(sum(amount_usd), 0) AS total_usd
    FROM {{silver_payments}}
    UNION ALL
    SELECT 'run-2', count(*), coalesce(sum(amount_usd), 0)
    FROM (WITH gnrl_payments AS (FROM all_general), rsrch_payments AS (FROM all_research) FROM {{silver_payments}})
)
SELECT gate, status, if(status = 'skipped', NULL, failed_errors) AS failed_errors, served_run_id, fact_rows, total_usd
FROM (SELECT *, if(bool_and(status = 'succeeded') OVER (), 'run-2', 'run-1') AS served_run_id FROM gates)
JOIN stars USING (served_run_id)
