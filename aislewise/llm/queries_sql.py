"""DuckDB equivalents of the reports in `queries` that can be expressed in plain SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM hashed
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_SQL} AS words FROM benchmark),
item_starts AS (
    SELECT *, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
    FROM items WHERE len(words) > 0
),
windows AS (SELECT item, size, words[start : start + size - 1] AS passage FROM item_starts),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
text_starts AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM texts, (SELECT DISTINCT size FROM windows)
),
passages AS (SELECT doc_id, start, words[start : start + size - 1] AS passage FROM text_starts),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, listed IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
