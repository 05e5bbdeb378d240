-- 60 evenly spaced dollars of each year, from all its payments laid end to end.
WITH laid_out AS (
    SELECT
        *,
        (amount_usd::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        sum(cents) OVER (
            PARTITION BY program_year ORDER BY sha256('run-1||' || coalesce(payment_id, '~'))
        ) AS cents_so_far,
        sum(cents) OVER (PARTITION BY program_year) AS all_cents,
        sum(amount_usd) OVER (PARTITION BY program_year) AS population_usd
    FROM {{silver_payments}}
    WHERE amount_usd > 0
)
SELECT
    program_year,
    ((120 * (cents_so_far - cents) + all_cents) // (2 * all_cents) + 1)::BIGINT AS first_unit,
    ((120 * cents_so_far + all_cents) // (2 * all_cents) - first_unit + 1)::BIGINT AS units,
    payment_id,
    recipient_key,
    manufacturer_name_norm AS manufacturer_key,
    amount_usd,
    population_usd
FROM laid_out
WHERE units > 0
