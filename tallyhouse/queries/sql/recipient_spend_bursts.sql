SELECT *
FROM (
    SELECT
        recipient_key,
        manufacturer_key,
        payment_date AS period_end,
        count(*) OVER thirty_days AS period_payments,
        sum(amount_usd) OVER thirty_days AS period_usd,
        sum(amount_usd) OVER (PARTITION BY recipient_key, manufacturer_key) AS total_usd
    FROM {{described_payments}}
    WHERE is_high_scrutiny AND is_known AND payment_date IS NOT NULL AND amount_usd > 0 AND manufacturer_key IS NOT NULL
    WINDOW thirty_days AS (
        PARTITION BY recipient_key, manufacturer_key
        ORDER BY payment_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    )
)
QUALIFY row_number() OVER (PARTITION BY recipient_key, manufacturer_key ORDER BY period_usd DESC, period_end) = 1
