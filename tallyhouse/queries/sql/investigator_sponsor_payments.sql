WITH payments AS MATERIALIZED {{described_payments}},
funding AS (
    SELECT
        'PHYS:' || unnest(list_distinct([
            principal_investigator_1_profile_id,
            principal_investigator_2_profile_id,
            principal_investigator_3_profile_id
        ])) AS recipient_key,
        manufacturer_key,
        payment_date AS funded_on,
        amount_usd AS funded_usd
    FROM {{research_study_satellite}} study JOIN payments ON study.payment_id IS NOT DISTINCT FROM payments.payment_id
)
SELECT
    payment_id, recipient_key, manufacturer_key, payment_date, amount_usd,
    count(*) AS research_payments,
    coalesce(sum(funded_usd), 0) AS research_usd,
    min(abs(payment_date - funded_on))::INTEGER AS nearest_days
FROM payments JOIN funding USING (recipient_key, manufacturer_key)
WHERE is_high_scrutiny AND abs(payment_date - funded_on) <= 90
GROUP BY ALL
