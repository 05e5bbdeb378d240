WITH days AS (
    SELECT recipient_key, payment_date, first(recipient_specialty ORDER BY payment_id DESC NULLS LAST) AS specialty
    FROM {{described_payments}}
    WHERE is_known AND payment_date IS NOT NULL AND recipient_specialty IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM days QUALIFY specialty IS DISTINCT FROM lag(specialty) OVER (PARTITION BY recipient_key ORDER BY payment_date)
)
SELECT
    recipient_key,
    (row_number() OVER in_time)::INTEGER AS version_no,
    specialty,
    payment_date AS valid_from,
    lead(payment_date) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY recipient_key ORDER BY payment_date)
