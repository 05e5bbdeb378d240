SELECT
    manufacturer_key,
    program_year,
    count(*) AS payments,
    coalesce(sum(amount_usd), 0) AS total_usd,
    count(*) FILTER (is_high_scrutiny) AS high_scrutiny_payments,
    coalesce(sum(amount_usd) FILTER (is_high_scrutiny), 0) AS high_scrutiny_usd,
    high_scrutiny_usd::DOUBLE / nullif(total_usd, 0)::DOUBLE AS high_scrutiny_share
FROM {{described_payments}}
GROUP BY manufacturer_key, program_year
