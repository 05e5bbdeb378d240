SELECT dataset, file_name, record_text, 'run-1' AS run_id FROM {{source_records}} WHERE is_corrupt
