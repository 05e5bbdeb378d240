WITH declared AS (
    SELECT 'GNRL' AS dataset, list(column_name) AS names
    FROM (DESCRIBE gnrl_payments) WHERE NOT starts_with(column_name, '_ingest')
    UNION ALL
    SELECT 'RSRCH', list(column_name) FROM (DESCRIBE rsrch_payments) WHERE NOT starts_with(column_name, '_ingest')
)
SELECT
    file_name,
    column_name,
    list_position(names, column_name) AS declared_position,
    list_position(header, column_name) AS found_position,
    CASE WHEN found_position IS NULL THEN 'missing' WHEN declared_position IS NULL THEN 'unexpected' ELSE 'moved' END
        AS drift
FROM (
    SELECT *, unnest(list_distinct(names || header)) AS column_name
    FROM {{source_records}} JOIN declared USING (dataset)
    WHERE record_no = 0
)
WHERE declared_position IS DISTINCT FROM found_position
