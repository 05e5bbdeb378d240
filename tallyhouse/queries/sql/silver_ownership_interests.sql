SELECT DISTINCT
    record_id,
    try_cast(regexp_extract(program_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS program_year,
    'PHYS:' || nullif(trim(physician_profile_id, ' '), '') AS recipient_key,
    {{normalized_company}} AS manufacturer_key,
    nullif(trim(manufacturer_name, ' '), '') AS manufacturer_name,
    try_cast(regexp_extract(total_amount_invested_usdollars, number_pattern, 1) AS DECIMAL(18, 2)) AS invested_usd,
    try_cast(regexp_extract(value_of_interest, number_pattern, 1) AS DECIMAL(18, 2)) AS value_usd,
    nullif(trim(terms_of_interest, ' '), '') AS terms_of_interest,
    _ingest_timestamp,
    _ingest_run_id,
    _ingest_source_file
FROM (
    SELECT
        *,
        applicable_manufacturer_or_applicable_gpo_making_payment_name AS manufacturer_name,
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$' AS number_pattern
    FROM ownrshp_interests
    QUALIFY _ingest_timestamp = max(_ingest_timestamp) OVER (PARTITION BY record_id)
)
WHERE record_id IS NOT NULL AND upper(change_type) IS DISTINCT FROM 'DELETE'
