-- Those of "split_records" that fit their header, each as a map from column name to value.
SELECT
    dataset,
    map(
        list_distinct(header), list_transform(list_distinct(header), lambda name: fields[list_position(header, name)])
    ) AS field,
    file_name AS _ingest_source_file,
    'run-1' AS _ingest_run_id
FROM split_records
WHERE record_no > 0 AND NOT is_corrupt
