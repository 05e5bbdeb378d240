-- What becomes of each gate in an enforced run.
SELECT
    gate,
    max(observed) FILTER (check_type = 'row_count_min') AS row_count,
    count(*) FILTER (passed) AS checks_passed,
    count(*) FILTER (NOT passed) AS checks_failed,
    count(*) FILTER (NOT passed AND severity = 'error') AS failed_errors,
    CASE
        WHEN sum(failed_errors) OVER (ORDER BY layer RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
            THEN 'skipped'
        WHEN failed_errors > 0 THEN 'failed'
        ELSE 'succeeded'
    END AS status
FROM {{gate_results}}
GROUP BY gate, layer
