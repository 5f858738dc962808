SELECT
    l_orderkey, l_linenumber, l_extendedprice, o_orderstatus AS order_status, c_name AS customer_name,
    n_name AS customer_nation, r_name AS customer_region, p_brand AS part_brand, s_name AS supplier_name
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
