WITH folder AS (FROM landed_lines) FROM {{folder_files}}
