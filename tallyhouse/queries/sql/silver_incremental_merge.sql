WITH days AS (SELECT _ingest_timestamp::DATE AS load_day FROM {{conformed_payments}})
SELECT
    *,
    CASE _ingest_timestamp::DATE
        WHEN (SELECT max(load_day) FROM days) THEN 'newest'
        WHEN (SELECT min(load_day) FROM days) THEN 'late'
        ELSE 'initial'
    END AS batch
FROM {{stream_silver_upsert}}
