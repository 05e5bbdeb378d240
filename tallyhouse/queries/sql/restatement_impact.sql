-- Silver is rebuilt as of the start and the end of every load day, and the two are compared.
WITH versions AS MATERIALIZED (SELECT *, _ingest_timestamp::DATE AS loaded FROM {{payment_versions}}),
days AS (SELECT DISTINCT loaded AS load_day FROM versions),
states AS (
    SELECT load_day, is_later, payment_id, amount_usd
    FROM (SELECT load_day, unnest([false, true]) AS is_later FROM days)
    JOIN versions ON loaded < load_day + is_later::INTEGER
    QUALIFY recency = min(recency) OVER (PARTITION BY load_day, is_later, payment_id) AND NOT is_deletion
),
compared AS (
    SELECT
        load_day, payment_id, bool_or(NOT is_later) AS had, bool_or(is_later) AS has,
        max(amount_usd) FILTER (NOT is_later) AS old_usd, max(amount_usd) FILTER (is_later) AS new_usd
    FROM states
    GROUP BY ALL
)
SELECT
    load_day,
    count(*) FILTER (has AND NOT had) AS added,
    count(*) FILTER (has AND had AND old_usd IS DISTINCT FROM new_usd) AS restated,
    count(*) FILTER (had AND NOT has) AS removed,
    coalesce(sum(new_usd), 0) - coalesce(sum(old_usd), 0) AS net_change_usd,
    count(*) FILTER (has) AS payments_after,
    coalesce(sum(new_usd), 0) AS total_after_usd
FROM days LEFT JOIN compared USING (load_day)
GROUP BY ALL
