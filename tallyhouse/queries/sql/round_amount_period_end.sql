SELECT
    payment_id, recipient_key, manufacturer_key, payment_date, amount_usd, is_round, is_month_end,
    coalesce(strftime(payment_date, '%m-%d') IN ('03-31', '06-30', '09-30', '12-31'), false) AS is_quarter_end,
    avg((is_round AND is_month_end)::INTEGER) OVER (PARTITION BY manufacturer_key) AS manufacturer_rate
FROM (
    SELECT
        *,
        coalesce(amount_usd > 0 AND amount_usd % 100 = 0, false) AS is_round,
        coalesce(day(payment_date + 1) = 1, false) AS is_month_end
    FROM {{described_payments}}
)
QUALIFY is_round OR is_month_end
