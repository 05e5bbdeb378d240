SELECT
    check_no, table_name, check_type, "columns", severity,
    if(check_type = 'row_count_min', observed >= 1000, observed = 0) AS passed,
    observed
FROM (
    SELECT 1, 'lineitem', 'unique', 'l_orderkey,l_linenumber', 'error',
        count(*) - count(DISTINCT (l_orderkey, l_linenumber))
    FROM lineitem
    UNION ALL
    SELECT 2, 'lineitem', 'not_null', 'l_partkey,l_suppkey', 'error', count(*)
    FROM lineitem WHERE l_partkey IS NULL OR l_suppkey IS NULL
    UNION ALL
    SELECT 3, 'lineitem', 'accepted_values', 'l_returnflag', 'error', count(*)
    FROM lineitem WHERE l_returnflag NOT IN ('A', 'N')
    UNION ALL
    SELECT 4, 'lineitem', 'referential', 'l_orderkey', 'error', count(l_orderkey)
    FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 5, 'lineitem', 'in_range', 'l_discount', 'error', count(*)
    FROM lineitem WHERE isnan(l_discount) OR l_discount < 0 OR l_discount > 0.08::DOUBLE
    UNION ALL
    SELECT 6, 'customer', 'non_negative', 'c_acctbal', 'warn', count(*) FROM customer WHERE c_acctbal < 0
    UNION ALL
    SELECT 7, 'orders', 'row_count_min', '-', 'error', count(*) FROM orders
) AS checks (check_no, table_name, check_type, "columns", severity, observed)
