SELECT
    sha256(date::VARCHAR) AS date_sk,
    date,
    year(date)::INTEGER AS calendar_year,
    quarter(date)::INTEGER AS calendar_quarter,
    month(date)::INTEGER AS calendar_month,
    monthname(date) AS month_name,
    strftime(date, '%Y-%m') AS year_month,
    day(date)::INTEGER AS day_of_month,
    (dayofweek(date) + 1)::INTEGER AS day_of_week,
    dayname(date) AS day_name,
    day(date + 1) = 1 AS is_month_end
FROM (
    SELECT unnest(generate_series(min(payment_date), max(payment_date), INTERVAL 1 DAY))::DATE AS date
    FROM {{silver_payments}}
)
