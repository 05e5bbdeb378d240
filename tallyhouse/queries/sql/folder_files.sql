-- The files whose lines are in "folder", with the parts of their names, sizes and fingerprints.
SELECT
    file_name,
    parts.dataset <> '' AS conforms,
    nullif(parts.dataset, '') AS dataset,
    nullif(parts.program_year, '') AS program_year,
    parts.published,
    parts.submitted,
    octet_length(content) AS size_bytes,
    sha256(content[1:64 * 1024 * 1024]) AS fingerprint,
    physical_lines
FROM (
    SELECT
        file_name,
        regexp_extract(
            file_name,
            '^OP_DTL_(GNRL|RSRCH|OWNRSHP)_PGYR(\d{4})_P(\d{8})_(\d{8})\.csv$',
            ['dataset', 'program_year', 'published', 'submitted']
        ) AS parts,
        encode(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS content,
        count(*) AS physical_lines
    FROM folder
    GROUP BY file_name
)
