-- General and research rows under the payment columns' names.
SELECT
    record_id AS payment_id,
    payment_category,
    program_year,
    date_of_payment AS payment_date,
    total_amount_of_payment_usdollars AS amount_usd,
    if(payment_category = 'RESEARCH', '1', number_of_payments_included_in_total_amount) AS number_of_payments,
    if(payment_category = 'RESEARCH', 'Research', nature_of_payment_or_transfer_of_value) AS nature_of_payment,
    form_of_payment_or_transfer_of_value AS form_of_payment,
    covered_recipient_profile_id AS recipient_profile_id,
    covered_recipient_type AS recipient_type,
    covered_recipient_npi AS recipient_npi,
    covered_recipient_first_name AS recipient_first_name,
    covered_recipient_last_name AS recipient_last_name,
    covered_recipient_specialty_1 AS recipient_specialty,
    recipient_city,
    recipient_state,
    teaching_hospital_id,
    teaching_hospital_name,
    applicable_manufacturer_or_applicable_gpo_making_payment_id AS manufacturer_id,
    applicable_manufacturer_or_applicable_gpo_making_payment_name AS manufacturer_name,
    applicable_manufacturer_or_applicable_gpo_making_payment_st AS manufacturer_state,
    related_product_indicator,
    dispute_status_for_publication AS dispute_indicator,
    delay_in_publication_indicator AS delay_in_publication,
    change_type,
    _ingest_timestamp,
    _ingest_run_id,
    _ingest_source_file
FROM (
    SELECT *, 'GENERAL' AS payment_category FROM gnrl_payments
    UNION ALL BY NAME
    SELECT *, 'RESEARCH' AS payment_category FROM rsrch_payments
)
