SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, p_partkey IS NOT NULL AS part_found,
    p_brand, p_type, count(*) OVER () AS total_lines
FROM lineitem
LEFT JOIN part ON p_partkey = l_partkey
