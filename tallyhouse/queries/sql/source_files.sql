WITH folder AS (FROM source_lines) FROM {{folder_files}}
