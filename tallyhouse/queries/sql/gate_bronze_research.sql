WITH runs AS (SELECT 'run-1' AS run_id), checked AS (SELECT *, 'run-1' AS run_id FROM rsrch_payments)
SELECT * EXCLUDE (loaded_at) FROM {{bronze_checks}} WHERE check_no <= 3
