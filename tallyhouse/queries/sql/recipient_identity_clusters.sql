WITH uses AS MATERIALIZED (
    SELECT recipient_key AS member, recipient_npi AS link, sum(amount_usd) AS usd
    FROM {{silver_payments}}
    WHERE recipient_key LIKE 'PHYS:%' OR recipient_key LIKE 'NPI:%'
    GROUP BY ALL
)
SELECT
    member AS recipient_key,
    least_member AS cluster_key,
    count(*) OVER (PARTITION BY least_member) AS cluster_size,
    coalesce(sum(usd), 0) AS total_usd,
    sum(total_usd) OVER (PARTITION BY least_member) AS cluster_usd
FROM uses JOIN {{linked_members}} USING (member)
GROUP BY member, least_member
