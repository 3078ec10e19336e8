-- What each document keeps once the 50-word windows that a smaller doc_id also has are removed.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT entry, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows),
marked AS (
    SELECT entry, place, word, bool_or(repeats) OVER (PARTITION BY entry ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged),
kept AS (
    SELECT entry, count(*) FILTER (removed) AS lost, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS text
    FROM marked GROUP BY entry)
SELECT doc_id, len(words) AS n_words, coalesce(lost, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (entry)
