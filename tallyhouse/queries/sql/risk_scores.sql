-- Every payment's score and band under the thresholds in "policy".
WITH context AS (
    SELECT
        *,
        is_known AND manufacturer_key IS NOT NULL AS is_attributed,
        CASE WHEN amount_usd > 0 THEN ln(amount_usd) END AS log_amount,
        count(log_amount) OVER comparable AS comparable_payments,
        nullif(round(stddev_pop(log_amount) OVER comparable, 9), 0) AS log_deviation,
        round((log_amount - avg(log_amount) OVER comparable) / log_deviation, 2) AS deviations,
        count(*) OVER (
            PARTITION BY recipient_key, manufacturer_key, nature_of_payment, amount_usd, payment_date
        ) AS copies,
        sum(amount_usd) FILTER (is_high_scrutiny AND amount_usd > 0 AND program_year IS NOT NULL) OVER (
            PARTITION BY recipient_key, manufacturer_key, program_year
        ) AS yearly_fees_usd,
        [upper(trim(dispute_indicator, ' ')), upper(trim(delay_in_publication, ' '))] AS flags
    FROM {{described_payments}}
    WINDOW comparable AS (PARTITION BY nature_of_payment, program_year)
),
scored AS (
    SELECT
        payment_id,
        manufacturer_key,
        program_year,
        amount_usd,
        if(deviations >= (SELECT unusual_deviations FROM policy) AND comparable_payments >= 30, 30, 0)
        + if(is_attributed AND amount_usd > 0 AND payment_date IS NOT NULL AND copies > 1, 25, 0)
        + if(is_attributed AND is_high_scrutiny AND yearly_fees_usd >= (SELECT heavy_fees_usd FROM policy), 20, 0)
        + if(amount_usd > 0 AND amount_usd % 100 = 0 AND payment_date = last_day(payment_date), 15, 0)
        + if(list_has_any(flags, ['YES', 'Y']), 10, 0) AS risk_score
    FROM context
)
SELECT
    *,
    CASE
        WHEN risk_score >= 40 THEN 'high'
        WHEN risk_score >= 20 THEN 'medium'
        WHEN risk_score > 0 THEN 'low'
        ELSE 'none'
    END AS risk_band
FROM scored
