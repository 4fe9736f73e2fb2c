SELECT coalesce(c_custkey, o_custkey) AS custkey,
    if(c_custkey IS NULL, 'Unknown', c_name) AS customer_name,
    list_sort(list_distinct(list(o_orderkey))) AS order_keys,
    count(o_orderkey) AS order_count
FROM customer
FULL JOIN orders ON o_custkey = c_custkey
GROUP BY ALL
