-- Every row of the star, with its surrogate key, its business key and all its values as text.
SELECT 'dim_recipient' AS entity, recipient_sk AS sk, recipient_key AS key, r::VARCHAR AS content
FROM {{gold_dim_recipient}} r
UNION ALL SELECT 'dim_manufacturer', manufacturer_sk, manufacturer_key, r::VARCHAR FROM {{gold_dim_manufacturer}} r
UNION ALL SELECT 'dim_nature', nature_sk, nature_of_payment, r::VARCHAR FROM {{gold_dim_nature}} r
UNION ALL SELECT 'dim_date', date_sk, date::VARCHAR, r::VARCHAR FROM {{gold_dim_date}} r
UNION ALL SELECT 'fact_payment', NULL, payment_id, r::VARCHAR FROM {{gold_fact_payment}} r
