SELECT
    payment_id,
    amount_usd,
    _ingest_source_file AS source_file,
    _ingest_run_id AS run_id,
    _ingest_timestamp AS loaded_at,
    first_value(_ingest_source_file) OVER history AS first_source_file,
    first_value(_ingest_timestamp) OVER history AS first_loaded_at,
    first_value(amount_usd) OVER history AS first_amount_usd,
    count(*) OVER history AS versions,
    bool_or(is_deletion) OVER history AS was_deleted
FROM {{payment_versions}}
WINDOW history AS (PARTITION BY payment_id ORDER BY recency DESC)
QUALIFY recency = 1 AND NOT is_deletion
