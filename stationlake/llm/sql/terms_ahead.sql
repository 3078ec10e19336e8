-- Each place of each document, counted from 0, with up to ten words from there on.
-- uses: document_terms
SELECT entry, place, list(word) OVER (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
FROM (SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM document_terms)
