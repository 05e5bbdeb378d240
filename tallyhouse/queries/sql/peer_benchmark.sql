SELECT
    *,
    count(*) OVER alike AS peers,
    median(usd_per_recipient) OVER alike AS peer_median,
    usd_per_recipient / nullif(peer_median, 0) AS ratio_to_median
FROM (
    SELECT
        manufacturer_key, program_year, nature_of_payment,
        count(DISTINCT recipient_key) AS recipients,
        sum(amount_usd) AS total_usd,
        total_usd::DOUBLE / recipients AS usd_per_recipient
    FROM {{described_payments}}
    WHERE is_known AND program_year IS NOT NULL AND nature_of_payment IS NOT NULL AND amount_usd IS NOT NULL
        AND manufacturer_key IN (SELECT {{normalized_company}} FROM peer_manufacturers)
    GROUP BY manufacturer_key, program_year, nature_of_payment
)
WINDOW alike AS (PARTITION BY program_year, nature_of_payment)
