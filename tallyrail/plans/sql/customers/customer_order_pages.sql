WITH paged AS (
    SELECT o_custkey AS custkey, o_orderkey,
        (row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderkey) - 1) // 10 AS page
    FROM orders
)
SELECT custkey, page, list(o_orderkey ORDER BY o_orderkey) AS order_keys
FROM paged
GROUP BY ALL
