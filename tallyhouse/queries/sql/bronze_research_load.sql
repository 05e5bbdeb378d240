WITH split_records AS {{source_records}} FROM {{research_columns}}
