-- The size and repetitiveness of each document, and whether it is too short or too repetitive.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
phrases AS (
    SELECT entry, place, word, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM (SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY entry ORDER BY place)),
judged AS (SELECT *, count(phrase) OVER (PARTITION BY entry, phrase) > 1 AS repeats FROM phrases),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY entry ORDER BY place ROWS 2 PRECEDING) AS covered FROM judged),
totals AS (SELECT entry, sum(length(word)) AS chars, count(*) FILTER (covered) AS repeated FROM marked GROUP BY entry)
SELECT doc_id, len(words) AS n_words, CAST(coalesce(chars, 0) AS BIGINT) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN totals USING (entry)
