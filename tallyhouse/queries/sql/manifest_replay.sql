SELECT
    payment_id, payment_category, program_year, payment_date, amount_usd, recipient_key, manufacturer_name_norm,
    file_name, content_fingerprint, status AS source_now
FROM (WITH source_lines AS (FROM landed_lines) FROM {{published_payments}})
JOIN {{landing_change_detection}} USING (file_name)
