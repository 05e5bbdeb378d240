WITH cells AS (
    SELECT
        _ingest_source_file,
        column_name,
        text,
        CASE
            WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
            WHEN column_name = 'amount_usd'
                AND regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL THEN 'typed'
            WHEN column_name = 'payment_date'
                AND regexp_full_match(text, '\d\d/\d\d/\d\d\d\d') AND text NOT LIKE '%0000'
                AND try_strptime(text, '%m/%d/%Y') IS NOT NULL THEN 'typed'
            WHEN column_name IN ('number_of_payments', 'program_year')
                AND try_cast(regexp_extract(text, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) IS NOT NULL THEN 'typed'
            ELSE 'unreadable'
        END AS outcome
    FROM {{conformed_payments}}
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (amount_usd, number_of_payments, program_year, payment_date))
),
counted AS (SELECT *, count(*) OVER (PARTITION BY _ingest_source_file, column_name, text) AS frequency FROM cells)
SELECT
    _ingest_source_file,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (outcome = 'missing') AS missing_rows,
    count(*) FILTER (outcome = 'unreadable') AS unreadable_rows,
    count(*) FILTER (outcome = 'typed') AS typed_rows,
    first(text ORDER BY frequency DESC, text) FILTER (outcome = 'unreadable') AS commonest_unreadable
FROM counted
GROUP BY ALL
