SELECT l_orderkey, l_linenumber, l_partkey,
    count(*) OVER (PARTITION BY l_partkey) AS product_lines,
    product_lines - count(*) OVER (PARTITION BY l_partkey, l_orderkey) AS related_lines
FROM lineitem
