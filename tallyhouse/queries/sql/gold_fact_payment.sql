SELECT
    payment_id,
    sha256(recipient_key) AS recipient_sk,
    sha256(coalesce(manufacturer_name_norm, '~')) AS manufacturer_sk,
    sha256(coalesce(nature_of_payment, '~')) AS nature_sk,
    sha256(coalesce(payment_date::VARCHAR, '~')) AS date_sk,
    payment_date, program_year, payment_category, amount_usd, number_of_payments, form_of_payment,
    related_product_indicator, dispute_indicator, delay_in_publication, _ingest_run_id
FROM {{silver_payments}}
