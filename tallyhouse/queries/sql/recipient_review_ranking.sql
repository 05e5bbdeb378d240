WITH findings AS (
    SELECT recipient_key, 1 AS test FROM {{round_amount_period_end}} WHERE is_round AND is_month_end
    UNION ALL SELECT recipient_key, 2 FROM {{specialty_peer_outliers}}
    UNION ALL SELECT recipient_key, 3 FROM {{suspected_double_payments}}
    UNION ALL SELECT recipient_key, 4 FROM {{ownership_conflicts}}
    UNION ALL SELECT recipient_key, 5 FROM {{investigator_sponsor_payments}}
),
totals AS (SELECT recipient_key, coalesce(sum(amount_usd), 0) AS total_usd FROM {{silver_payments}} GROUP BY ALL)
SELECT
    recipient_key,
    row_number() OVER (ORDER BY count(DISTINCT test) DESC, total_usd DESC, recipient_key) AS review_rank,
    count(DISTINCT test)::INTEGER AS signals,
    count(*) FILTER (test = 1) AS round_month_end_payments,
    count(*) FILTER (test = 2) AS outlier_years,
    count(*) FILTER (test = 3) AS double_payments,
    count(*) FILTER (test = 4) AS ownership_links,
    count(*) FILTER (test = 5) AS investigator_fees,
    total_usd
FROM findings JOIN totals USING (recipient_key)
WHERE recipient_key <> 'UNKNOWN'
GROUP BY recipient_key, total_usd
