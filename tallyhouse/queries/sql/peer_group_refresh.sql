WITH gnrl_payments AS (
    FROM {{published_general}}
    WHERE upper(trim(applicable_manufacturer_or_applicable_gpo_making_payment_name, ' ')) IN {{peer_names}}
        OR NOT EXISTS {{peer_names}}
),
rsrch_payments AS (
    FROM {{published_research}}
    WHERE upper(trim(applicable_manufacturer_or_applicable_gpo_making_payment_name, ' ')) IN {{peer_names}}
        OR NOT EXISTS {{peer_names}}
)
SELECT
    manufacturer_key,
    program_year,
    payment_category,
    count(*) AS payments,
    count(DISTINCT recipient_key) AS recipients,
    coalesce(sum(amount_usd), 0) AS total_usd
FROM {{described_payments}}
GROUP BY ALL
