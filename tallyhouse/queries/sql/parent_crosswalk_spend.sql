SELECT
    coalesce(parent, manufacturer_key) AS parent_key,
    program_year,
    count(DISTINCT manufacturer_key) AS entities,
    count(*) AS payments,
    count(parent) AS mapped_payments,
    coalesce(sum(amount_usd), 0) AS total_usd
FROM {{described_payments}} LEFT JOIN {{parent_links}} ON name = manufacturer_key
GROUP BY ALL
