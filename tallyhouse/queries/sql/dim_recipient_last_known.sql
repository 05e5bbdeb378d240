SELECT
    sha256(recipient_key) AS recipient_sk,
    recipient_key,
    arg_max(recipient_type, place) AS recipient_type,
    arg_max(recipient_npi, place) AS recipient_npi,
    arg_max(recipient_first_name, place) AS first_name,
    arg_max(recipient_last_name, place) AS last_name,
    arg_max(recipient_specialty, place) AS specialty,
    arg_max(recipient_city, place) AS city,
    arg_max(recipient_state, place) AS state,
    arg_max(teaching_hospital_id, place) AS teaching_hospital_id,
    arg_max(teaching_hospital_name, place) AS teaching_hospital_name
FROM (
    SELECT *, row_number() OVER (ORDER BY payment_date NULLS FIRST, payment_id NULLS FIRST) AS place
    FROM {{silver_payments}}
)
GROUP BY recipient_key
