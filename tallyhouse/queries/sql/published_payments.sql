-- The silver rows that the source files alone amount to, each with the size and fingerprint of its file.
WITH gnrl_payments AS {{published_general}},
rsrch_payments AS {{published_research}}
SELECT payments.*, file_name, size_bytes, fingerprint AS content_fingerprint
FROM {{silver_payments}} payments JOIN {{source_files}} ON file_name = _ingest_source_file
