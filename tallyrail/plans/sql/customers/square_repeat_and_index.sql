WITH squares AS (SELECT l_orderkey, l_linenumber::BIGINT * l_linenumber AS square FROM lineitem),
copies AS (SELECT *, unnest(range(square // 4)) FROM squares WHERE square % 2 = 0)
SELECT row_number() OVER (ORDER BY l_orderkey, square) - 1 AS element_index, l_orderkey, square,
    'Index ' || element_index || ': ' || square AS line_text
FROM copies
