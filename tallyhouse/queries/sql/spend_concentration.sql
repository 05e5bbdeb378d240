SELECT
    manufacturer_key,
    program_year,
    count(*) AS recipients,
    sum(usd) AS total_usd,
    max(usd::DOUBLE / whole::DOUBLE) AS top_share,
    sum((usd::DOUBLE / whole::DOUBLE) ^ 2) AS concentration_index,
    min(place) FILTER (so_far * 5 >= whole * 4) AS recipients_for_80_percent
FROM (
    SELECT
        manufacturer_key,
        program_year,
        sum(amount_usd) AS usd,
        sum(usd) OVER (PARTITION BY manufacturer_key, program_year) AS whole,
        sum(usd) OVER largest_first AS so_far,
        row_number() OVER largest_first AS place
    FROM {{described_payments}}
    WHERE is_known AND amount_usd > 0 AND program_year IS NOT NULL AND manufacturer_key IS NOT NULL
    GROUP BY manufacturer_key, program_year, recipient_key
    WINDOW largest_first AS (PARTITION BY manufacturer_key, program_year ORDER BY sum(amount_usd) DESC, recipient_key)
)
GROUP BY ALL
