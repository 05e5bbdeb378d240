SELECT
    _ingest_timestamp::DATE AS load_day,
    count(*) AS row_count,
    count(*) - count(record_id) AS null_id_rows,
    count(*) - count(DISTINCT [record_id]) AS surplus_rows,
    count(*) FILTER (program_year IS NULL OR total_amount_of_payment_usdollars IS NULL) AS incomplete_rows,
    CASE
        WHEN null_id_rows > 0 OR surplus_rows > 0 OR row_count < 1000 THEN 'error'
        WHEN incomplete_rows > 0 THEN 'warn'
        ELSE 'ok'
    END AS status
FROM gnrl_payments
GROUP BY load_day
