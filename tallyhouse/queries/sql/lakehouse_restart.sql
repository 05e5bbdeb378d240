WITH gnrl_payments AS MATERIALIZED {{published_general}}, rsrch_payments AS MATERIALIZED {{published_research}}
SELECT 'silver_payments' AS table_name, count(*) AS row_count, coalesce(sum(amount_usd), 0) AS total_usd
FROM {{silver_payments}}
UNION ALL SELECT 'fact_payment', count(*), coalesce(sum(amount_usd), 0) FROM {{gold_fact_payment}}
UNION ALL SELECT entity, rows_written, NULL FROM {{gold_star_schema}} WHERE entity <> 'fact_payment'
UNION ALL SELECT 'bronze_general', count(*), NULL FROM gnrl_payments
UNION ALL SELECT 'bronze_research', count(*), NULL FROM rsrch_payments
UNION ALL SELECT 'quarantine', count(*), NULL FROM {{bronze_quarantine}} WHERE dataset <> 'OWNRSHP'
UNION ALL SELECT 'dq_results', count(*), NULL FROM {{gate_results}}
