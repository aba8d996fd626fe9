WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
tokens AS (SELECT row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
windows AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS span
    FROM tokens),
judged AS (
    SELECT row_id, i, word, i + 34 <= n_words AND count(*) OVER (PARTITION BY span) > 1 AS repeats FROM windows),
marked AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY row_id ORDER BY i ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (row_id)
GROUP BY row_id, doc_id
