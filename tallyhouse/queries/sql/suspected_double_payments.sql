SELECT
    payment_id,
    lag(payment_id) OVER alike AS previous_payment_id,
    recipient_key, manufacturer_key, nature_of_payment, amount_usd, payment_date,
    (payment_date - lag(payment_date) OVER alike)::INTEGER AS days_apart
FROM {{described_payments}}
WHERE is_known AND payment_id IS NOT NULL AND payment_date IS NOT NULL
    AND manufacturer_key IS NOT NULL AND amount_usd > 0
WINDOW alike AS (
    PARTITION BY recipient_key, manufacturer_key, amount_usd, nature_of_payment ORDER BY payment_date, payment_id
)
QUALIFY days_apart <= 3
