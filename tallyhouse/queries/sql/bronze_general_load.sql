WITH split_records AS {{source_records}} FROM {{general_columns}}
