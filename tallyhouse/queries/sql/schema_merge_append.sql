WITH combined AS (
    SELECT * EXCLUDE (_ingest_timestamp)
    FROM (FROM gnrl_payments UNION ALL BY NAME FROM rsrch_payments UNION ALL BY NAME FROM ownrshp_interests)
),
origins AS (
    SELECT column_name, arg_min(source, turn) AS first_source
    FROM (
        SELECT column_name, 'gnrl_payments' AS source, 1 AS turn FROM (DESCRIBE gnrl_payments)
        UNION ALL SELECT column_name, 'rsrch_payments', 2 FROM (DESCRIBE rsrch_payments)
        UNION ALL SELECT column_name, 'ownrshp_interests', 3 FROM (DESCRIBE ownrshp_interests)
    )
    WHERE column_name <> '_ingest_timestamp'
    GROUP BY column_name
),
cells AS (FROM combined UNPIVOT (text FOR column_name IN (COLUMNS(*))))
SELECT
    column_name,
    first_source,
    (SELECT count(*) FROM combined) AS table_rows,
    count(text) AS filled_rows,
    coalesce(sum(length(text)), 0)::BIGINT AS total_length
FROM origins LEFT JOIN cells USING (column_name)
GROUP BY column_name, first_source
