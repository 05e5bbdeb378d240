FROM (
    SELECT
        recipient_key,
        manufacturer_key,
        program_year,
        count(DISTINCT record_id) AS interests,
        max(value_usd) AS largest_interest_usd
    FROM {{silver_ownership_interests}}
    GROUP BY ALL
)
JOIN (
    SELECT
        recipient_key, manufacturer_key, program_year, count(*) AS payments, coalesce(sum(amount_usd), 0) AS total_usd
    FROM {{described_payments}}
    GROUP BY ALL
) USING (recipient_key, manufacturer_key, program_year)
