WITH pieces AS (
    SELECT unnest(regexp_split_to_array(text, '[\pZ\t-\r\x85]+')) AS piece FROM documents
)
SELECT lower(replace(piece, 'İ', 'i' || chr(775))) AS word, count(*) AS occurrences
FROM pieces
WHERE piece != ''
GROUP BY word
