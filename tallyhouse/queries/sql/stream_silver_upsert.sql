SELECT
    payment_id, payment_category, program_year, payment_date, amount_usd, nature_of_payment, recipient_key,
    manufacturer_name_norm, change_type, _ingest_timestamp, _ingest_run_id
FROM {{silver_payments}}
