-- Cleansed rows with their keys. Recency 1 is a payment's latest version.
WITH cleansed AS MATERIALIZED {{cleansed_payments}},
companies AS (
    SELECT manufacturer_name, {{normalized_company}} AS manufacturer_name_norm
    FROM (SELECT DISTINCT manufacturer_name FROM cleansed)
)
SELECT
    cleansed.*,
    coalesce('PHYS:' || recipient_profile_id, 'HOSP:' || teaching_hospital_id, 'NPI:' || recipient_npi, 'UNKNOWN')
        AS recipient_key,
    manufacturer_name_norm,
    coalesce(upper(change_type) = 'DELETE', false) AS is_deletion,
    row_number() OVER (
        PARTITION BY payment_id
        ORDER BY
            _ingest_timestamp DESC, program_year DESC NULLS LAST, payment_category DESC,
            payment_date DESC NULLS LAST, amount_usd DESC NULLS LAST, number_of_payments DESC NULLS LAST,
            nature_of_payment DESC NULLS LAST, form_of_payment DESC NULLS LAST,
            recipient_profile_id DESC NULLS LAST, recipient_type DESC NULLS LAST, recipient_npi DESC NULLS LAST,
            recipient_first_name DESC NULLS LAST, recipient_last_name DESC NULLS LAST,
            recipient_specialty DESC NULLS LAST, recipient_city DESC NULLS LAST, recipient_state DESC NULLS LAST,
            teaching_hospital_id DESC NULLS LAST, teaching_hospital_name DESC NULLS LAST,
            manufacturer_id DESC NULLS LAST, manufacturer_name DESC NULLS LAST, manufacturer_state DESC NULLS LAST,
            related_product_indicator DESC NULLS LAST, dispute_indicator DESC NULLS LAST,
            delay_in_publication DESC NULLS LAST, change_type DESC NULLS LAST,
            _ingest_run_id DESC, _ingest_source_file DESC
    ) AS recency
FROM cleansed LEFT JOIN companies USING (manufacturer_name)
