WITH counts AS (
    SELECT
        count(*) AS n,
        count(DISTINCT [payment_id]) AS ids,
        count(*) FILTER (payment_id IS NULL OR recipient_key IS NULL OR manufacturer_name_norm IS NULL) AS keyless,
        count(*) FILTER (amount_usd < 0) AS negative,
        count(*) FILTER (payment_category NOT IN ('GENERAL', 'RESEARCH')) AS strays,
        count(*) FILTER (payment_date IS NULL) AS undated
    FROM {{silver_payments}}
)
SELECT 'run-1' AS run_id, checks.*
FROM counts, LATERAL (
    VALUES
        (
            1, 'unique', 'payment_id', 'error', n = ids, n - ids,
            printf('%d surplus rows on key [''payment_id''] (%d total, %d distinct)', n - ids, n, ids)
        ),
        (
            2, 'not_null', 'payment_id,recipient_key,manufacturer_name_norm', 'error', keyless = 0, keyless,
            keyless || ' rows with NULL in [''payment_id'', ''recipient_key'', ''manufacturer_name_norm'']'
        ),
        (3, 'non_negative', 'amount_usd', 'warn', negative = 0, negative, negative || ' negative values in amount_usd'),
        (
            4, 'accepted_values', 'payment_category', 'error', strays = 0, strays,
            strays || ' rows in payment_category outside accepted values'
        ),
        (5, 'not_null', 'payment_date', 'warn', undated = 0, undated,
            undated || ' rows with NULL in [''payment_date'']'),
        (6, 'row_count_min', '-', 'error', n >= 1000, n, printf('row count %d vs minimum 1000', n))
) AS checks (check_no, check_type, "columns", severity, passed, observed, detail)
