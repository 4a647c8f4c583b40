"""DuckDB reference implementations of the queries expressible in SQL. Not designed to scale."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words,
        least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, item_id, width, item_start, words[item_start + 1 : item_start + width] AS words
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS item_start FROM items WHERE width > 0)
), text_windows AS (
    SELECT row_id, start, words[start + 1 : start + width] AS words
    FROM (
        SELECT *, unnest(range(len(words) - width + 1)) AS start
        FROM texts, (SELECT DISTINCT width FROM item_windows)
    )
), occurrences AS MATERIALIZED (
    SELECT row_id, item, item_id, width, start, start - item_start AS shift,
        start - row_number() OVER (PARTITION BY row_id, item, start - item_start ORDER BY start)
            AS run
    FROM text_windows JOIN item_windows USING (words)
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT row_id, item_id, unnest(range(start, start + width)) AS place FROM occurrences)
    GROUP BY row_id
), longest AS (
    SELECT row_id, min(start) AS first, count(*) + width - 1 AS length
    FROM occurrences GROUP BY row_id, item, width, shift, run
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length DESC, first) = 1
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
    coalesce(length, 0) AS longest_match, first AS longest_start
FROM texts LEFT JOIN hits USING (row_id) LEFT JOIN longest USING (row_id)
"""
