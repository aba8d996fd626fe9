WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
tokens AS (SELECT row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
shingles AS (
    SELECT DISTINCT row_id,
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM tokens QUALIFY i <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles),
links AS (
    SELECT a.row_id, b.row_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_id <> b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable AS (
    SELECT row_id, doc_id FROM docs
    UNION
    SELECT other, doc_id FROM reachable JOIN links USING (row_id))
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.row_id = docs.row_id) AS n_shingles,
    (SELECT min(doc_id) FROM reachable WHERE reachable.row_id = docs.row_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_id = docs.row_id) AS n_links
FROM docs
