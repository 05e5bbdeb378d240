WITH incomes AS MATERIALIZED (
    SELECT recipient_key, program_year, specialty, sum(amount_usd) AS total_usd
    FROM {{described_payments}} JOIN {{gold_dim_recipient}} USING (recipient_key)
    WHERE is_high_scrutiny AND is_known AND amount_usd IS NOT NULL
    GROUP BY ALL
),
quartiles AS (
    SELECT
        program_year,
        specialty,
        count(*) AS peers,
        list_sort(list(total_usd))[ceil(peers / 4)::BIGINT] AS q1_usd,
        list_sort(list(total_usd))[ceil(3 * peers / 4)::BIGINT] AS q3_usd
    FROM incomes
    GROUP BY program_year, specialty
)
FROM incomes JOIN quartiles USING (program_year, specialty)
WHERE peers >= 10 AND total_usd > q3_usd + 1.5 * (q3_usd - q1_usd)
