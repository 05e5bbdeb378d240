WITH dated AS MATERIALIZED (
    SELECT manufacturer_key, date_trunc('month', payment_date) AS month, payment_date, amount_usd
    FROM {{described_payments}}
    WHERE manufacturer_key IS NOT NULL AND payment_date IS NOT NULL
),
months AS MATERIALIZED (
    SELECT manufacturer_key, month, count(payment_date) AS payments, coalesce(sum(amount_usd), 0) AS total_usd
    FROM (
        SELECT manufacturer_key, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM dated
        GROUP BY manufacturer_key
    )
    LEFT JOIN dated USING (manufacturer_key, month)
    GROUP BY ALL
)
SELECT
    m.manufacturer_key,
    strftime(m.month, '%Y-%m') AS year_month,
    m.payments,
    m.total_usd,
    sum(m.total_usd) OVER (PARTITION BY m.manufacturer_key, year(m.month) ORDER BY m.month) AS year_to_date_usd,
    earlier.total_usd AS prior_year_usd
FROM months m
LEFT JOIN months earlier ON earlier.manufacturer_key = m.manufacturer_key AND earlier.month + INTERVAL 1 YEAR = m.month
