WITH dimensions AS (
    SELECT entity, key_column, count(sk) AS own_members, count(*) FILTER (sk = sha256('~')) = 0 AS member_added
    FROM {{star_entities}} LEFT JOIN {{star_rows}} USING (entity)
    WHERE key_column IS NOT NULL
    GROUP BY ALL
)
SELECT
    entity AS dimension,
    own_members + member_added::INTEGER AS members,
    member_added,
    count(sk) AS matched_facts,
    count(*) FILTER (sk = sha256('~')) AS unknown_facts,
    coalesce(sum(amount_usd) FILTER (sk = sha256('~')), 0) AS unknown_usd
FROM dimensions LEFT JOIN {{fact_keys}} USING (key_column)
GROUP BY ALL
