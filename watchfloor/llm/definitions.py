"""DuckDB reference queries for the SQL-expressible parts of the ``jobs`` reports, to cross-check the Spark code."""

BASE_QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM places QUALIFY place + 4 <= size),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, row_number() OVER () AS text_no, text FROM documents
    UNION ALL SELECT true, item_id, row_number() OVER (), text FROM benchmark),
split AS MATERIALIZED (
    SELECT is_item, id, text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
places AS (SELECT * EXCLUDE words, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM split),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places),
windows AS (SELECT id AS item_id, len(words) AS width, words FROM ahead WHERE is_item AND len(words) = least(size, 10)),
runs AS (SELECT id, place, words[:width] AS words FROM ahead, (SELECT DISTINCT width FROM windows) WHERE NOT is_item),
hits AS (SELECT id, item_id, unnest(range(place, place + width)) AS hit FROM runs JOIN windows USING (words)),
found AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""
