SELECT
    file_name,
    row_limit,
    file_name[:-5] || '__dev' || row_limit || '.csv' AS extract_name,
    count(*) - 1 AS records,
    sum(strlen(record_text) + 1)::BIGINT AS size_bytes
FROM {{source_records}} JOIN (VALUES (100), (400000)) AS limits (row_limit) ON record_no <= row_limit
GROUP BY ALL
