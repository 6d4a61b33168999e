-- Chunks of 1,000 characters overlapping by 100 of every non-empty document text.
WITH d AS (
    SELECT doc_id, text, length(text) AS n FROM documents WHERE text IS NOT NULL AND length(text) > 0
), k AS (
    SELECT doc_id, text, unnest(generate_series(0, CAST(greatest(ceil((n - 1000) / 900.0), 0) AS BIGINT))) AS k FROM d
)
SELECT doc_id, CAST(k AS INTEGER) AS chunk_no, CAST(doc_id AS VARCHAR) || '-' || CAST(k AS VARCHAR) AS id,
       substring(text, k * 900 + 1, 1000) AS content FROM k
