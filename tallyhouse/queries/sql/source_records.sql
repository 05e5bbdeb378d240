-- The records of the conforming files; record 0 is the header. Quoting is taken to be well formed,
-- so a line starts a record if an even number of quotes comes before it.
WITH lines AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM source_lines JOIN (SELECT file_name, dataset FROM {{source_files}} WHERE conforms) USING (file_name)
),
marked AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS starts_record FROM lines
),
joined AS (
    SELECT file_name, dataset, first_line, string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM (
        SELECT *, max(line_no) FILTER (starts_record) OVER (PARTITION BY file_name ORDER BY line_no) AS first_line
        FROM marked
    )
    GROUP BY ALL
),
records AS MATERIALIZED (
    SELECT
        file_name,
        dataset,
        row_number() OVER (PARTITION BY file_name ORDER BY first_line) - 1 AS record_no,
        record_text,
        list_transform(
            regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM joined
    WHERE record_text <> ''
)
SELECT *, len(fields) <> len(header) AS is_corrupt
FROM records
JOIN (
    SELECT file_name, list_transform(fields, lambda field: lower(coalesce(field, ''))) AS header
    FROM records
    WHERE record_no = 0
) USING (file_name)
