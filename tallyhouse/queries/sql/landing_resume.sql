SELECT
    file_name,
    s.size_bytes,
    l.size_bytes AS landed_bytes_before,
    CASE WHEN l.size_bytes IS NULL THEN 'copied' WHEN l.size_bytes = s.size_bytes THEN 'kept' ELSE 'replaced' END
        AS action,
    if(l.size_bytes = s.size_bytes, l.fingerprint, s.fingerprint) AS landed_fingerprint
FROM {{source_files}} s LEFT JOIN {{landed_files}} l USING (file_name)
WHERE s.conforms
