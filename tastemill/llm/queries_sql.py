"""DuckDB SQL reference implementations of selected text queries, used to verify them in tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words FROM documents
), placed AS MATERIALIZED (
    SELECT row, doc_id, len(words) AS n, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM docs
), phrases AS (
    SELECT row, doc_id, place, n, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM placed
), repeated AS (
    SELECT row, place FROM phrases WHERE place + 12 <= n
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT row, unnest(range(place, place + 13)) AS place FROM repeated)
        USING (row, place)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row)
"""

LINE_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, source, text, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS source_pages
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT row, source, source_pages, generate_subscripts(lines, 1) AS place,
                 unnest(lines) AS line
          FROM docs)
), judged AS (
    SELECT row, place, line, count(DISTINCT row) OVER (PARTITION BY source, trimmed) AS pages,
           trimmed <> '' AND pages >= 5 AND pages / source_pages > 0.02 AS dropped
    FROM lines
), rebuilt AS (
    SELECT row, count(*) FILTER (dropped) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY row
)
SELECT doc_id, source, rebuilt.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM docs LEFT JOIN rebuilt USING (row)
"""
