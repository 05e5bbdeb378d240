SELECT
    manufacturer_key,
    program_year,
    (row_number() OVER (PARTITION BY manufacturer_key, program_year ORDER BY total_usd DESC, recipient_key))::INTEGER
        AS "position",
    recipient_key, full_name, teaching_hospital_name, specialty, payments, total_usd
FROM (
    SELECT manufacturer_key, program_year, recipient_key, count(*) AS payments, sum(amount_usd) AS total_usd
    FROM {{described_payments}}
    WHERE is_known AND amount_usd IS NOT NULL AND program_year IS NOT NULL AND manufacturer_key IS NOT NULL
    GROUP BY ALL
)
JOIN {{gold_dim_recipient}} USING (recipient_key)
QUALIFY "position" <= 10
