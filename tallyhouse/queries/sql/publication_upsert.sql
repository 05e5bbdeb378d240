SELECT
    p.payment_id,
    CASE
        WHEN p.is_deletion THEN if(s.recipient_key IS NULL, 'ignored', 'deleted')
        ELSE if(s.recipient_key IS NULL, 'inserted', 'updated')
    END AS action,
    s.program_year AS old_program_year,
    if(p.is_deletion, NULL, p.program_year) AS new_program_year,
    s.amount_usd AS old_amount_usd,
    if(p.is_deletion, NULL, p.amount_usd) AS new_amount_usd
FROM (
    WITH gnrl_payments AS {{published_general}}, rsrch_payments AS {{published_research}}
    FROM {{payment_versions}} WHERE recency = 1
) p
LEFT JOIN {{silver_payments}} s ON p.payment_id IS NOT DISTINCT FROM s.payment_id
