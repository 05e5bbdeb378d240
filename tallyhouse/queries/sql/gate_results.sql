-- The results of all four gates. Gates of a later layer run only if those of the earlier ones pass.
SELECT 'gate_bronze_general' AS gate, 1 AS layer, * FROM {{gate_bronze_general}}
UNION ALL SELECT 'gate_bronze_research', 1, * FROM {{gate_bronze_research}}
UNION ALL SELECT 'gate_silver_payments', 2, * FROM {{gate_silver_payments}}
UNION ALL SELECT 'gate_gold_fact', 3, * FROM {{gate_gold_fact}}
