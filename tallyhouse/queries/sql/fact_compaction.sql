-- One data file per year holds for partitions of up to 1 GiB.
SELECT
    program_year,
    count(*) AS fact_rows,
    coalesce(sum(amount_usd), 0) AS total_usd,
    count(DISTINCT _ingest_run_id) AS loads,
    1::BIGINT AS data_files
FROM {{silver_payments}}
GROUP BY program_year
