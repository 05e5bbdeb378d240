SELECT
    manufacturer_name,
    manufacturer_name_norm,
    count(*) AS versions,
    count(*) OVER (PARTITION BY manufacturer_name_norm) AS spellings
FROM {{payment_versions}}
GROUP BY manufacturer_name, manufacturer_name_norm
