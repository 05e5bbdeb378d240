SELECT
    nullif(payment_id, '') AS payment_id,
    program_year, payment_date, amount_usd, nature_of_payment, manufacturer_name, recipient_key,
    recipient_last_name, recipient_city, teaching_hospital_name,
    nullif(_ingest_source_file, '') AS _ingest_source_file
FROM {{described_payments}}
WHERE is_high_scrutiny
