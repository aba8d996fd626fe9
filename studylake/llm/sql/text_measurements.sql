WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 1)) AS at_word,
        unnest(list_transform(range(1, len(words) - 1), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])))
            AS phrase
    FROM docs),
repeats AS (
    SELECT row_id, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT row_id, unnest(range(at_word, at_word + 3)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1))
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM docs LEFT JOIN repeats USING (row_id)
