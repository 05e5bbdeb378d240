WITH periods AS MATERIALIZED {{dim_recipient_specialty_history}}
SELECT
    p.payment_id, p.recipient_key, p.payment_date, p.amount_usd,
    in_force.version_no,
    in_force.specialty AS specialty_at_payment,
    latest.specialty AS current_specialty,
    coalesce(in_force.specialty <> latest.specialty, false) AS has_changed
FROM {{silver_payments}} p
LEFT JOIN periods in_force
    ON in_force.recipient_key = p.recipient_key
    AND in_force.valid_from <= p.payment_date
    AND p.payment_date < coalesce(in_force.valid_to, DATE 'infinity')
LEFT JOIN (FROM periods WHERE is_current) latest ON latest.recipient_key = p.recipient_key
