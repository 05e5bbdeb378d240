WITH RECURSIVE links AS MATERIALIZED {{parent_links}},
payers AS MATERIALIZED (
    SELECT manufacturer_key, coalesce(sum(amount_usd), 0) AS total_usd
    FROM {{described_payments}}
    WHERE manufacturer_key IS NOT NULL
    GROUP BY ALL
),
walks AS (
    SELECT manufacturer_key, [manufacturer_key] AS path FROM payers
    UNION ALL
    SELECT manufacturer_key, list_append(path, parent)
    FROM walks JOIN links ON name = path[-1]
    WHERE NOT list_contains(path, parent)
),
roots AS (
    SELECT
        manufacturer_key,
        if(parent IS NULL, path[-1], list_min(path[list_position(path, parent):])) AS root_key,
        list_position(path, root_key) - 1 AS depth,
        parent IS NOT NULL AS reaches_cycle
    FROM (SELECT manufacturer_key, arg_max(path, len(path)) AS path FROM walks GROUP BY ALL)
    LEFT JOIN links ON name = path[-1]
)
SELECT *, sum(total_usd) OVER (PARTITION BY root_key) AS family_usd FROM roots JOIN payers USING (manufacturer_key)
