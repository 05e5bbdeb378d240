SELECT
    sha256(recipient_key) AS recipient_sk,
    recipient_key,
    recipient_type,
    recipient_npi,
    recipient_first_name AS first_name,
    recipient_last_name AS last_name,
    concat_ws(' ', recipient_first_name, recipient_last_name) AS full_name,
    recipient_specialty AS specialty,
    recipient_city AS city,
    recipient_state AS state,
    teaching_hospital_id,
    teaching_hospital_name,
    if(teaching_hospital_id IS NULL, 'Individual', 'Teaching Hospital') AS recipient_class
FROM {{silver_payments}}
QUALIFY row_number() OVER (
    PARTITION BY recipient_key ORDER BY payment_date DESC NULLS LAST, payment_id DESC NULLS LAST
) = 1
