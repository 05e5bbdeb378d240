WITH members AS MATERIALIZED (SELECT key_column, sk FROM {{star_entities}} JOIN {{star_rows}} USING (entity)),
uses AS MATERIALIZED {{fact_keys}},
findings AS (
    SELECT key_column, sk AS orphan, amount_usd FROM uses ANTI JOIN members USING (key_column, sk)
    UNION ALL BY NAME
    SELECT key_column, sk AS unused FROM members ANTI JOIN uses USING (key_column, sk)
)
SELECT
    entity AS dimension,
    key_column,
    count(orphan) AS orphan_rows,
    count(DISTINCT orphan) AS orphan_keys,
    coalesce(sum(amount_usd), 0) AS orphan_usd,
    count(unused) AS unused_members,
    count(orphan) = 0 AS passed
FROM {{star_entities}} LEFT JOIN findings USING (key_column)
WHERE key_column IS NOT NULL
GROUP BY ALL
