-- The records of the other sender's conforming files, cut from each file's whole text. Ownership files have no
-- header, so they get one; "record_no" 0 is the header.
WITH files AS (
    SELECT
        file_name,
        dataset,
        if(dataset = 'RSRCH', '|', ',') AS delimiter,
        replace('(?:"(?:[^"]|"")*"?)?[^,\n]*', ',', delimiter) AS field,
        if(dataset = 'OWNRSHP', concat_ws(
            ',', 'record_id', 'program_year', 'physician_profile_id',
            'applicable_manufacturer_or_applicable_gpo_making_payment_id',
            'applicable_manufacturer_or_applicable_gpo_making_payment_name',
            'total_amount_invested_usdollars', 'value_of_interest', 'terms_of_interest', 'change_type' || chr(10)
        ), '') || regexp_replace(string_agg(line_text, chr(10) ORDER BY line_no), '^\x{FEFF}', '') AS content
    FROM delivery_lines
    JOIN (WITH folder AS (FROM delivery_lines) FROM {{folder_files}} WHERE conforms) USING (file_name)
    GROUP BY file_name, dataset
),
texts AS (
    SELECT
        * EXCLUDE (content),
        list_filter(
            regexp_extract_all(content, field || '(?:[' || delimiter || ']' || field || ')*'),
            lambda record: record NOT IN ('', chr(13))
        ) AS records
    FROM files
),
records AS MATERIALIZED (
    SELECT
        file_name,
        dataset,
        record_no,
        list_transform(
            regexp_extract_all(delimiter || regexp_replace(record, '\r$', ''), '[' || delimiter || '](' || field || ')', 1),
            lambda raw: nullif(if(
                raw LIKE '"%',
                replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
                raw
            ), '')
        ) AS fields
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record, unnest(range(len(records))) AS record_no FROM texts)
)
SELECT
    *,
    len(fields) <> len(header) OR dataset = 'OWNRSHP' AND fields[7] IS NOT NULL AND interest_usd IS NULL AS is_corrupt
FROM (
    SELECT
        *,
        try_cast(regexp_extract(fields[7], '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(18, 2))
            AS interest_usd
    FROM records
)
JOIN (
    SELECT file_name, list_transform(fields, lambda field: lower(coalesce(field, ''))) AS header
    FROM records
    WHERE record_no = 0
) USING (file_name)
