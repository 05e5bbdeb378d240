WITH records AS (
    SELECT
        file_name,
        is_corrupt,
        fields[list_position(
            header, if(dataset = 'OWNRSHP', 'total_amount_invested_usdollars', 'total_amount_of_payment_usdollars')
        )] AS amount
    FROM {{source_records}}
    WHERE record_no > 0
)
SELECT
    file_name,
    dataset,
    physical_lines,
    count(is_corrupt) AS records_read,
    count(*) FILTER (NOT is_corrupt) AS rows_loaded,
    count(*) FILTER (is_corrupt) AS rows_quarantined,
    coalesce(
        sum(try_cast(regexp_extract(amount, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(18, 2)))
            FILTER (NOT is_corrupt),
        0
    ) AS control_total_usd
FROM {{source_files}} LEFT JOIN records USING (file_name)
WHERE conforms
GROUP BY ALL
