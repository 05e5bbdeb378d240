-- Every fact once for each of its surrogate keys.
SELECT key_column, sk, amount_usd
FROM {{gold_fact_payment}} UNPIVOT (sk FOR key_column IN (recipient_sk, manufacturer_sk, nature_sk, date_sk))
