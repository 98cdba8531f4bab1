WITH items AS (SELECT text, min(item_id) AS item_id FROM benchmark GROUP BY text),
texts AS (
    SELECT sha256(text) AS digest, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT text FROM documents UNION SELECT text FROM items)
),
words AS (
    SELECT digest, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM texts
),
shingles AS (
    SELECT DISTINCT digest,
           string_agg(word, ' ') OVER (
               PARTITION BY digest ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM words
    QUALIFY place < greatest(n_words - 4, 1)
),
wanted AS (
    SELECT digest AS item, item_id, shingle, count(*) OVER (PARTITION BY digest) AS n_shingles
    FROM items JOIN shingles ON digest = sha256(text)
),
contained AS (
    SELECT digest, item_id, count(*) / n_shingles AS containment
    FROM shingles JOIN wanted USING (shingle)
    GROUP BY digest, item, item_id, n_shingles
    HAVING containment >= 0.8
),
findings AS (
    SELECT digest, count(*) AS n_items, max(containment) AS containment,
           first(item_id ORDER BY containment DESC, item_id) AS item_id
    FROM contained
    GROUP BY digest
)
SELECT doc_id, digest IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, item_id,
       containment
FROM documents LEFT JOIN findings ON digest = sha256(text)
