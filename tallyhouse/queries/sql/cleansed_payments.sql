-- Conformed rows, trimmed and typed.
SELECT * REPLACE (
    try_cast(regexp_extract(program_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS program_year,
    try_cast(regexp_extract(number_of_payments, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS number_of_payments,
    try_cast(regexp_extract(amount_usd, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(18, 2))
        AS amount_usd,
    CASE
        WHEN regexp_full_match(payment_date, '\d\d/\d\d/\d\d\d\d') AND payment_date NOT LIKE '%0000'
        THEN try_strptime(payment_date, '%m/%d/%Y')::DATE
    END AS payment_date,
    nullif(trim(nature_of_payment, ' '), '') AS nature_of_payment,
    nullif(trim(form_of_payment, ' '), '') AS form_of_payment,
    nullif(trim(recipient_profile_id, ' '), '') AS recipient_profile_id,
    nullif(trim(recipient_npi, ' '), '') AS recipient_npi,
    nullif(trim(recipient_first_name, ' '), '') AS recipient_first_name,
    nullif(trim(recipient_last_name, ' '), '') AS recipient_last_name,
    nullif(trim(recipient_specialty, ' '), '') AS recipient_specialty,
    nullif(trim(recipient_city, ' '), '') AS recipient_city,
    nullif(trim(recipient_state, ' '), '') AS recipient_state,
    nullif(trim(teaching_hospital_id, ' '), '') AS teaching_hospital_id,
    nullif(trim(teaching_hospital_name, ' '), '') AS teaching_hospital_name,
    nullif(trim(manufacturer_name, ' '), '') AS manufacturer_name
)
FROM {{conformed_payments}}
