WITH sizes AS (
    SELECT (SELECT count(*) FROM orders) AS all_orders,
           (SELECT count(*) FROM lineitem) AS all_lines),
suite(rule_id, amber, red, out_of, faulty_rows) AS (
    SELECT 'Q01', 1, 10, NULL, count(*) - count(DISTINCT o_orderkey) FROM orders
    UNION ALL SELECT 'Q02', 5, 15, count(*), count(*) FILTER (o_totalprice > 450000) FROM orders
    UNION ALL SELECT 'Q03', 1, 5, (SELECT all_orders FROM sizes), count(*)
        FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
    UNION ALL SELECT 'Q04', 20, 30, count(*), count(*) FILTER (l_discount > 0.08) FROM lineitem
    UNION ALL SELECT 'Q05', 5, 10, (SELECT all_lines FROM sizes), count(*)
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_shipdate < o_orderdate
    UNION ALL SELECT 'Q06', 1, 10, NULL, count(*) FROM lineitem WHERE l_shipdate IS NULL
    UNION ALL SELECT 'Q07', 1, 10, NULL, count(*)
        FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL SELECT 'Q08', 10, 20, count(*), count(*) FILTER (c_acctbal < 0) FROM customer
    UNION ALL SELECT 'Q11', 1, 6, NULL, count(*) FROM supplier WHERE s_acctbal < 0)
SELECT rule_id, faulty_rows,
       if(out_of IS NULL, faulty_rows,
          round_even(100 * (faulty_rows / nullif(out_of, 0)) * 100, 0) / 100) AS rule_result,
       CASE WHEN rule_result >= red THEN 'Red' WHEN rule_result >= amber THEN 'Amber'
            WHEN rule_result < amber THEN 'Green' END AS result_rag
FROM suite
