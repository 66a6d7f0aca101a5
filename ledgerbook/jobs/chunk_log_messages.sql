-- Document texts split into pieces of at most 4,000 characters.
SELECT doc_id, CAST(k + 1 AS INTEGER) AS chunk_no, substr(text, CAST(k * 4000 + 1 AS INTEGER), 4000) AS chunk
FROM documents, generate_series(0, CAST(ceil(length(text) / 4000.0) AS BIGINT) - 1) AS g(k)
WHERE text IS NOT NULL AND length(text) > 0
