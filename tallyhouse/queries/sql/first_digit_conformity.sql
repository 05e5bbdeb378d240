WITH counted AS (
    SELECT
        manufacturer_name_norm AS manufacturer_key,
        count(*) FILTER (amount_usd > 0) AS payments,
        count(*) - payments AS untested_payments,
        histogram(left(ltrim(amount_usd::VARCHAR, '0.'), 1)) FILTER (amount_usd > 0) AS digits
    FROM {{silver_payments}}
    GROUP BY manufacturer_name_norm
),
shares AS (
    SELECT *, coalesce(digits[digit::VARCHAR], 0) / nullif(payments, 0) AS share, log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM counted)
),
measured AS (
    SELECT
        manufacturer_key,
        payments,
        untested_payments,
        avg(abs(share - expected)) AS mean_deviation,
        sum(payments * share * ln(nullif(share, 0) / expected)) AS h,
        arg_max(digit, share - expected)::INTEGER AS excess_digit,
        max(share - expected) AS excess_share
    FROM shares
    GROUP BY manufacturer_key, payments, untested_payments
)
SELECT
    manufacturer_key,
    payments,
    untested_payments,
    mean_deviation,
    exp(-h) * (1 + h + h * h / 2 + h * h * h / 6) AS p_value,
    excess_digit,
    excess_share,
    CASE
        WHEN mean_deviation <= 0.006 THEN 'close'
        WHEN mean_deviation <= 0.012 THEN 'acceptable'
        WHEN mean_deviation <= 0.015 THEN 'marginal'
        WHEN p_value < 0.01 THEN 'nonconforming'
        WHEN payments > 0 THEN 'within_chance'
    END AS conformity
FROM measured
