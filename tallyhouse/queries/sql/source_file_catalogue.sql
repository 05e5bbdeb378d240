SELECT
    file_name,
    CASE WHEN NOT conforms THEN 'rejected' WHEN program_year IN ('2024', '2025') THEN 'accepted' ELSE 'out_of_scope' END
        AS status,
    dataset,
    program_year,
    size_bytes
FROM {{source_files}}
