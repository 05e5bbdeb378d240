WITH uses AS MATERIALIZED (
    SELECT manufacturer_key AS member, nullif(trim(manufacturer_id, ' '), '') AS link, count(*) AS payments
    FROM {{described_payments}}
    WHERE manufacturer_key IS NOT NULL
    GROUP BY ALL
),
grouped AS (
    SELECT *, sum(payments) OVER (PARTITION BY member) AS name_payments FROM uses JOIN {{linked_members}} USING (member)
)
SELECT DISTINCT
    member AS manufacturer_key,
    name_payments::BIGINT AS payments,
    first_value(member) OVER (PARTITION BY least_member ORDER BY name_payments DESC, member) AS entity_key,
    count(DISTINCT member) OVER (PARTITION BY least_member) AS entity_names,
    count(DISTINCT link) OVER (PARTITION BY least_member) AS entity_ids
FROM grouped
