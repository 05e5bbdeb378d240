SELECT
    file_name,
    dataset,
    count(*) FILTER (NOT is_corrupt) AS rows_loaded,
    count(*) FILTER (is_corrupt) AS rows_quarantined,
    count(DISTINCT fields[list_position(header, 'record_id')]) FILTER (NOT is_corrupt) AS record_ids
FROM {{source_records}}
WHERE record_no > 0 AND dataset IN ('GNRL', 'RSRCH')
GROUP BY ALL
