WITH cells AS (
    SELECT
        *,
        record_no > 0 AND NOT is_corrupt AS is_loaded,
        dataset = 'OWNRSHP' AND column_name = 'value_of_interest' AS is_decimal,
        if(is_loaded, fields[list_position(header, column_name)], NULL) AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{delivered_records}})
    WHERE column_name <> ''
)
SELECT
    dataset,
    file_name,
    column_name,
    count(*) FILTER (is_loaded) AS rows_loaded,
    count(*) FILTER (record_no > 0 AND is_corrupt) AS rows_quarantined,
    count(value) AS filled_rows,
    if(is_decimal, NULL, coalesce(sum(length(value)), 0))::BIGINT AS total_length,
    if(is_decimal, coalesce(sum(interest_usd) FILTER (is_loaded), 0), NULL) AS total_usd
FROM cells
GROUP BY dataset, file_name, column_name, is_decimal
