SELECT
    year(payment_date)::INTEGER AS calendar_year,
    quarter(payment_date)::INTEGER AS calendar_quarter,
    recipient_class,
    count(*) AS payments,
    coalesce(sum(amount_usd), 0) AS total_usd,
    coalesce(sum(amount_usd) FILTER (is_high_scrutiny), 0) AS high_scrutiny_usd,
    coalesce(sum(amount_usd) FILTER (payment_date = last_day(payment_date)), 0) AS month_end_usd
FROM {{described_payments}}
JOIN (SELECT recipient_key, recipient_class FROM {{gold_dim_recipient}}) USING (recipient_key)
GROUP BY ALL
