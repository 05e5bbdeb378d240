WITH counts AS (
    SELECT
        count(*) AS n,
        count(DISTINCT [payment_id]) AS ids,
        count(*) FILTER (payment_id || recipient_sk || manufacturer_sk || date_sk IS NULL) AS keyless
    FROM {{gold_fact_payment}}
)
SELECT 'run-1' AS run_id, checks.*
FROM counts, LATERAL (
    VALUES
        (
            1, 'not_null', 'payment_id,recipient_sk,manufacturer_sk,date_sk', 'error', keyless = 0, keyless,
            keyless || ' rows with NULL in [''payment_id'', ''recipient_sk'', ''manufacturer_sk'', ''date_sk'']'
        ),
        (
            2, 'unique', 'payment_id', 'error', n = ids, n - ids,
            printf('%d surplus rows on key [''payment_id''] (%d total, %d distinct)', n - ids, n, ids)
        ),
        (3, 'row_count_min', '-', 'error', n >= 1000, n, printf('row count %d vs minimum 1000', n))
) AS checks (check_no, check_type, "columns", severity, passed, observed, detail)
