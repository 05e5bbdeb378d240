SELECT
    payment_category,
    count(fate) AS rows_in,
    count(*) FILTER (fate = 'superseded') AS rows_superseded,
    count(*) FILTER (fate = 'deleted') AS rows_deleted,
    count(*) FILTER (fate = 'out') AS rows_out,
    count(*) FILTER (fate <> 'out') AS rows_removed,
    coalesce(sum(amount_usd), 0) AS usd_in,
    coalesce(sum(amount_usd) FILTER (fate = 'superseded'), 0) AS usd_superseded,
    coalesce(sum(amount_usd) FILTER (fate = 'deleted'), 0) AS usd_deleted,
    coalesce(sum(amount_usd) FILTER (fate = 'out'), 0) AS usd_out
FROM (VALUES ('GENERAL'), ('RESEARCH')) AS categories (payment_category)
LEFT JOIN (
    SELECT *, CASE WHEN recency > 1 THEN 'superseded' WHEN is_deletion THEN 'deleted' ELSE 'out' END AS fate
    FROM {{payment_versions}}
) USING (payment_category)
GROUP BY ALL
