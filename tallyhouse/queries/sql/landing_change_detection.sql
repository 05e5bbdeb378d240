SELECT
    file_name,
    CASE
        WHEN l.size_bytes IS NULL THEN 'new'
        WHEN s.size_bytes IS NULL THEN 'withdrawn'
        WHEN s.size_bytes = l.size_bytes AND s.fingerprint = l.fingerprint THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    s.size_bytes AS source_bytes,
    l.size_bytes AS landed_bytes,
    s.fingerprint AS source_fingerprint,
    l.fingerprint AS landed_fingerprint
FROM {{source_files}} s FULL JOIN {{landed_files}} l USING (file_name)
WHERE s.conforms OR l.conforms
