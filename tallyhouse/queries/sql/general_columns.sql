-- The declared columns of the sound general payments among "split_records".
SELECT
    field['record_id'] AS record_id,
    field['program_year'] AS program_year,
    field['date_of_payment'] AS date_of_payment,
    field['total_amount_of_payment_usdollars'] AS total_amount_of_payment_usdollars,
    field['number_of_payments_included_in_total_amount'] AS number_of_payments_included_in_total_amount,
    field['nature_of_payment_or_transfer_of_value'] AS nature_of_payment_or_transfer_of_value,
    field['form_of_payment_or_transfer_of_value'] AS form_of_payment_or_transfer_of_value,
    field['covered_recipient_profile_id'] AS covered_recipient_profile_id,
    field['covered_recipient_type'] AS covered_recipient_type,
    field['covered_recipient_npi'] AS covered_recipient_npi,
    field['covered_recipient_first_name'] AS covered_recipient_first_name,
    field['covered_recipient_last_name'] AS covered_recipient_last_name,
    field['covered_recipient_specialty_1'] AS covered_recipient_specialty_1,
    field['recipient_city'] AS recipient_city,
    field['recipient_state'] AS recipient_state,
    field['teaching_hospital_id'] AS teaching_hospital_id,
    field['teaching_hospital_name'] AS teaching_hospital_name,
    field['applicable_manufacturer_or_applicable_gpo_making_payment_id']
        AS applicable_manufacturer_or_applicable_gpo_making_payment_id,
    field['applicable_manufacturer_or_applicable_gpo_making_payment_name']
        AS applicable_manufacturer_or_applicable_gpo_making_payment_name,
    coalesce(
        field['applicable_manufacturer_or_applicable_gpo_making_payment_st'],
        field['applicable_manufacturer_or_applicable_gpo_making_payment_state']
    ) AS applicable_manufacturer_or_applicable_gpo_making_payment_st,
    field['related_product_indicator'] AS related_product_indicator,
    field['dispute_status_for_publication'] AS dispute_status_for_publication,
    field['delay_in_publication_indicator'] AS delay_in_publication_indicator,
    field['change_type'] AS change_type,
    _ingest_source_file,
    _ingest_run_id
FROM {{named_fields}}
WHERE dataset = 'GNRL'
