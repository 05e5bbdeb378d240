WITH checked AS (
    SELECT *, ['gnrl_payments', _ingest_run_id] AS run_id FROM gnrl_payments
    UNION ALL BY NAME
    SELECT *, ['rsrch_payments', _ingest_run_id] AS run_id FROM rsrch_payments
),
runs AS (SELECT DISTINCT run_id FROM checked),
results AS (
    SELECT run_id[1] AS table_name, run_id[2] AS run_id, loaded_at, check_no, check_type, severity, passed, observed
    FROM {{bronze_checks}}
)
SELECT
    *,
    list_position(
        list_append(
            list_reverse(list(passed) OVER (PARTITION BY table_name, check_no ORDER BY loaded_at, run_id)), true
        ),
        true
    )::BIGINT - 1 AS failing_streak
FROM results
WHERE table_name = 'gnrl_payments' OR check_no <= 3
