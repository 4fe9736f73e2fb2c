WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT line, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT line, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(total - 3, 1)
), sizes AS (
    SELECT line, count(*) AS size FROM shingles GROUP BY line
), shared AS (
    SELECT a.line AS a, b.line AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.line = a JOIN sizes y ON y.line = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached(line, other) AS (
    SELECT line, line FROM texts
    UNION
    SELECT line, b FROM reached JOIN links ON a = other
), components AS (
    SELECT r.line, min(t.doc_id) AS component_id, count(*) AS component_size
    FROM reached r JOIN texts t ON t.line = r.other
    GROUP BY r.line
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, component_size
FROM texts JOIN components USING (line) LEFT JOIN sizes USING (line)
