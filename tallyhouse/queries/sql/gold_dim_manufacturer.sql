SELECT
    sha256(coalesce(manufacturer_name_norm, '~')) AS manufacturer_sk,
    manufacturer_name_norm AS manufacturer_key,
    max(manufacturer_name) AS manufacturer_name,
    max(manufacturer_id) AS manufacturer_id,
    max(manufacturer_state) AS manufacturer_state
FROM {{silver_payments}}
GROUP BY ALL
