WITH split_records AS MATERIALIZED {{delivered_records}},
gnrl_payments AS (SELECT *, TIMESTAMP '9999-12-31' AS _ingest_timestamp FROM {{general_columns}}),
rsrch_payments AS (SELECT *, TIMESTAMP '9999-12-31' AS _ingest_timestamp FROM {{research_columns}})
SELECT
    payment_category,
    program_year,
    dimension_state AS manufacturer_state,
    count(*) AS payments,
    count(DISTINCT coalesce(manufacturer_name_norm, '~')) AS manufacturers,
    count(DISTINCT recipient_key) AS recipients,
    coalesce(sum(amount_usd), 0) AS total_usd,
    'payment_category,program_year' AS partitioned_by
FROM (
    SELECT *, max(manufacturer_state) OVER (PARTITION BY manufacturer_name_norm) AS dimension_state
    FROM {{silver_payments}}
)
GROUP BY payment_category, program_year, dimension_state
