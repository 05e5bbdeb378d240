WITH split_records AS {{source_records}} FROM {{named_fields}}
