-- Each payment's latest version, unless it is a deletion.
SELECT * EXCLUDE (is_deletion, recency) FROM {{payment_versions}} WHERE recency = 1 AND NOT is_deletion
