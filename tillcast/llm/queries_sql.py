"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_distance(asked.vector, other.vector) AS score
    FROM usable AS asked
    JOIN usable AS other ON len(asked.vector) = len(other.vector) AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank,
       vec_id, score
FROM pairs
QUALIFY rank <= 10
"""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= n_words - 4
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles
    WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, size
HAVING containment >= 0.75
UNION ALL
SELECT doc.id, item.id, 1.0::DOUBLE
FROM (SELECT id, words FROM worded WHERE NOT is_item) AS doc
JOIN (SELECT DISTINCT id, words FROM worded WHERE is_item AND len(words) BETWEEN 1 AND 4) AS item
  ON contains(' ' || array_to_string(doc.words, ' ') || ' ',
              ' ' || array_to_string(item.words, ' ') || ' ')
"""
