-- The four bronze checks for each run_id of "runs", over its rows in "checked".
WITH counts AS (
    SELECT
        run_id,
        min(_ingest_timestamp) AS loaded_at,
        count(_ingest_timestamp) AS n,
        n - count(record_id) AS null_ids,
        count(DISTINCT record_id) + sign(null_ids) AS ids,
        count(_ingest_timestamp) FILTER (program_year IS NULL OR total_amount_of_payment_usdollars IS NULL) AS gaps
    FROM runs LEFT JOIN checked USING (run_id)
    GROUP BY run_id
)
SELECT run_id, loaded_at, checks.*
FROM counts, LATERAL (
    VALUES
        (1, 'not_null', 'record_id', 'error', null_ids = 0, null_ids, null_ids || ' rows with NULL in [''record_id'']'),
        (
            2, 'unique', 'record_id', 'error', n = ids, n - ids,
            printf('%d surplus rows on key [''record_id''] (%d total, %d distinct)', n - ids, n, ids)
        ),
        (3, 'row_count_min', '-', 'error', n >= 1000, n, printf('row count %d vs minimum 1000', n)),
        (
            4, 'not_null', 'program_year,total_amount_of_payment_usdollars', 'warn', gaps = 0, gaps,
            gaps || ' rows with NULL in [''program_year'', ''total_amount_of_payment_usdollars'']'
        )
) AS checks (check_no, check_type, "columns", severity, passed, observed, detail)
