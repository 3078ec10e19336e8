-- Where each document spells out one of four license names.
-- uses: document_terms, terms_ahead
WITH spelled (phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')),
named AS (
    SELECT entry, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM terms_ahead JOIN spelled ON ahead[1] = phrase[1] AND ahead[1:len(phrase)] = phrase
    GROUP BY entry)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM document_terms LEFT JOIN named USING (entry)
