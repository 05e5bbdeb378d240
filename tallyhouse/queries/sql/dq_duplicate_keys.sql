SELECT
    payment_id,
    count(*) AS row_count,
    count(*) - 1 AS surplus_rows,
    count(*) - count(DISTINCT whole_row) AS exact_copies,
    count(DISTINCT _ingest_run_id) AS loads,
    count(DISTINCT payment_category) AS categories,
    CASE
        WHEN count(DISTINCT whole_row) > loads THEN 'conflict'
        WHEN exact_copies > 0 THEN 'double_load'
        ELSE 'restatement'
    END AS cause
FROM {{conformed_payments}} whole_row
GROUP BY payment_id
HAVING count(*) > 1
