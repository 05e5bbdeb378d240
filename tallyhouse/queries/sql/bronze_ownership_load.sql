SELECT
    field['record_id'] AS record_id,
    field['program_year'] AS program_year,
    field['physician_profile_id'] AS physician_profile_id,
    field['applicable_manufacturer_or_applicable_gpo_making_payment_id']
        AS applicable_manufacturer_or_applicable_gpo_making_payment_id,
    field['applicable_manufacturer_or_applicable_gpo_making_payment_name']
        AS applicable_manufacturer_or_applicable_gpo_making_payment_name,
    field['total_amount_invested_usdollars'] AS total_amount_invested_usdollars,
    field['value_of_interest'] AS value_of_interest,
    field['terms_of_interest'] AS terms_of_interest,
    field['change_type'] AS change_type,
    _ingest_source_file,
    _ingest_run_id
FROM {{loaded_records}}
WHERE dataset = 'OWNRSHP'
