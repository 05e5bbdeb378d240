SELECT
    'run-1' AS run_id,
    count(*) FILTER (conforms) AS files_landed,
    coalesce(sum(size_bytes) FILTER (conforms), 0)::BIGINT AS bytes_landed,
    coalesce(string_agg(DISTINCT program_year, ',' ORDER BY program_year), '') AS program_years,
    coalesce(string_agg(DISTINCT dataset, ',' ORDER BY dataset), '') AS datasets,
    count(*) FILTER (NOT conforms) AS files_rejected
FROM {{source_files}}
