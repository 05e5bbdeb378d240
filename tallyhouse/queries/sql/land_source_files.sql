SELECT
    file_name, dataset, program_year, published, submitted, size_bytes, fingerprint AS content_fingerprint,
    'run-1' AS run_id
FROM {{source_files}}
WHERE conforms
