"""Naive DuckDB reference queries for the corpus reports that can be expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM (SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines) WHERE content <> ''
), windows AS (
    SELECT doc_id, place, content, lead(content, 1) OVER downwards AS second, lead(content, 2) OVER downwards AS third
    FROM filled WINDOW downwards AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, second, third ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, number, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM filled
    SEMI JOIN (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats) USING (doc_id, place)
), spans AS (
    SELECT doc_id, min(number) AS first, max(number) + 1 AS beyond FROM covered GROUP BY doc_id, run
), kept AS (
    SELECT lines.doc_id, string_agg(line, chr(10) ORDER BY number) AS text
    FROM lines ANTI JOIN spans ON lines.doc_id = spans.doc_id AND number >= first AND number < beyond
    GROUP BY lines.doc_id
), removed AS (
    SELECT doc_id, sum(beyond - first) AS total, string_agg(first || ':' || beyond, ',' ORDER BY first) AS listed
    FROM spans GROUP BY doc_id
)
SELECT doc_id, CASE WHEN documents.text IS NOT NULL THEN coalesce(kept.text, '') END AS text,
       coalesce(total, 0)::BIGINT AS n_lines_removed, coalesce(listed, '') AS removed_spans
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)
"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT a AS doc_id, count(*) AS n_links FROM links GROUP BY a) USING (doc_id)
"""
