WITH newest AS (SELECT max(_ingest_timestamp)::DATE FROM {{conformed_payments}}),
earlier_general AS (FROM gnrl_payments WHERE _ingest_timestamp < (FROM newest)),
earlier_research AS (FROM rsrch_payments WHERE _ingest_timestamp < (FROM newest)),
both_stars AS (
    SELECT entity, key, content AS old_row
    FROM (WITH gnrl_payments AS (FROM earlier_general), rsrch_payments AS (FROM earlier_research) FROM {{star_rows}})
    UNION ALL BY NAME
    SELECT entity, key, content AS new_row FROM {{star_rows}}
),
paired AS (SELECT entity, key, max(old_row) AS old_row, max(new_row) AS new_row FROM both_stars GROUP BY ALL)
SELECT
    entity,
    count(old_row) AS rows_before,
    count(new_row) FILTER (old_row IS NULL) AS inserted,
    count(*) FILTER (old_row <> new_row) AS updated,
    count(old_row) FILTER (new_row IS NULL) AS deleted,
    count(*) FILTER (old_row = new_row) AS unchanged,
    count(new_row) AS rows_after
FROM {{star_entities}} LEFT JOIN paired USING (entity)
GROUP BY ALL
