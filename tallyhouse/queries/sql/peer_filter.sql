SELECT
    payment_id, payment_category, program_year, amount_usd, manufacturer_id, manufacturer_name, change_type,
    _ingest_run_id
FROM {{conformed_payments}}
WHERE upper(trim(manufacturer_name, ' ')) IN {{peer_names}} OR NOT EXISTS {{peer_names}}
