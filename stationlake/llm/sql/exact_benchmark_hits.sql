-- The words of each document that lie in a window of a benchmark item, and those items.
-- uses: document_terms, terms_ahead
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[place:place + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)),
phrases AS (SELECT entry, place, ahead[1:size] AS phrase FROM terms_ahead, (SELECT DISTINCT size FROM windows)),
covered AS (SELECT entry, item_id, unnest(range(place, place + size)) AS hit FROM phrases JOIN windows USING (phrase)),
hits AS (
    SELECT entry, count(DISTINCT hit) AS places, count(DISTINCT item_id) AS quoted,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered GROUP BY entry)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(quoted, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM document_terms LEFT JOIN hits USING (entry)
