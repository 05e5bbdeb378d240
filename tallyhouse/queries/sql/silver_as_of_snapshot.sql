WITH versions AS MATERIALIZED {{payment_versions}},
earlier AS (
    FROM versions
    WHERE _ingest_timestamp < TIMESTAMP '2026-07-01'
    QUALIFY recency = min(recency) OVER (PARTITION BY payment_id) AND NOT is_deletion
),
present AS (FROM versions WHERE recency = 1 AND NOT is_deletion)
SELECT
    e.payment_id, e.program_year, e.amount_usd, e.recipient_key, e.manufacturer_name_norm, e._ingest_run_id,
    CASE
        WHEN p.recency IS NULL THEN 'deleted'
        WHEN (e.program_year, e.amount_usd, e.recipient_key, e.manufacturer_name_norm)
            IS DISTINCT FROM (p.program_year, p.amount_usd, p.recipient_key, p.manufacturer_name_norm) THEN 'restated'
        ELSE 'same'
    END AS status_now,
    p.amount_usd AS amount_now_usd
FROM earlier e LEFT JOIN present p ON e.payment_id IS NOT DISTINCT FROM p.payment_id
