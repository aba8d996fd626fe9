WITH docs AS (
    SELECT row_number() OVER () AS row_id, doc_id, crc32(coalesce(doc_id::VARCHAR, '')) % 10 = 0 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (
    SELECT row_id, doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token FROM docs),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY row_id, doc_id, held_out, train_tokens
