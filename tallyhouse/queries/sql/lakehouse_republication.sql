WITH built AS (
    SELECT 'run-1' AS served_run_id, * FROM (WITH source_lines AS (FROM landed_lines) FROM {{published_payments}})
    UNION ALL
    SELECT 'run-2', * FROM {{published_payments}}
),
served AS (
    SELECT 'run-1' AS after_run, 'run-1' AS served_run_id
    UNION ALL
    SELECT 'run-2', if(bool_or(status = 'failed'), 'run-1', 'run-2') FROM {{lakehouse_full_refresh}}
)
SELECT
    after_run, served_run_id, file_name, content_fingerprint, program_year,
    count(*) AS fact_rows, coalesce(sum(amount_usd), 0) AS total_usd
FROM served JOIN built USING (served_run_id)
GROUP BY ALL
