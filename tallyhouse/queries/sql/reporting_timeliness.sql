WITH payments AS (
    SELECT *, min(_ingest_timestamp) OVER (PARTITION BY payment_id)::DATE AS first_loaded
    FROM {{payment_versions}}
    QUALIFY recency = 1 AND NOT is_deletion
),
judged AS (
    SELECT
        *,
        first_loaded - if(program_year BETWEEN 1 AND 9998, make_date(program_year + 1, 6, 30), NULL) AS days_late,
        year(payment_date) <> program_year AS is_out_of_year
    FROM payments
)
SELECT
    manufacturer_name_norm AS manufacturer_key,
    program_year,
    count(*) AS payments,
    count(*) FILTER (days_late > 0) AS late_payments,
    coalesce(sum(amount_usd) FILTER (days_late > 0), 0) AS late_usd,
    (max(days_late) FILTER (days_late > 0))::INTEGER AS longest_delay_days,
    count(*) FILTER (is_out_of_year) AS out_of_year_payments,
    coalesce(sum(amount_usd) FILTER (is_out_of_year), 0) AS out_of_year_usd
FROM judged
GROUP BY ALL
