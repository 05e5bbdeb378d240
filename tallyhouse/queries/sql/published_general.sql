-- The general extracts as one load that is newer than all others.
SELECT *, TIMESTAMP '9999-12-31' AS _ingest_timestamp FROM {{bronze_general_load}}
