"""DuckDB reference queries for some of the jobs in `jobs`, written for readability as an independent check."""

import string

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS folded
          FROM documents)
    WINDOW copies AS (PARTITION BY folded)"""

DOCUMENT_QUALITY = r"""
    WITH docs AS (
        SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               least(greatest(count(*) OVER (PARTITION BY source) * 0.005, 3), 1000) AS line_limit
        FROM documents),
    lines AS (
        SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
               regexp_extract_all(lower(line), '[\pL\pM\pN]+') AS plain
        FROM (SELECT doc_id, source, line_limit, unnest(string_split(body, chr(10))) AS line,
                     generate_subscripts(string_split(body, chr(10)), 1) AS place FROM docs)),
    passages AS (
        SELECT *, count(*) FILTER (len(plain) > 0 AND NOT repeated) OVER (PARTITION BY doc_id ORDER BY place) AS passage
        FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS n_docs,
                     len(plain) > 0 AND n_docs > 3 AS repeated FROM lines)),
    by_lines AS (
        SELECT doc_id, count(*) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS n_dup_lines,
               sum(n * removed::INT)::BIGINT AS n_removed_words, count(*) FILTER (removed) AS n_removed_lines
        FROM (SELECT *, sum(n * repeated::INT) OVER (PARTITION BY doc_id, passage) AS passage_words,
                     repeated AND (n_docs > line_limit OR passage_words >= 8) AS removed FROM passages)
        GROUP BY doc_id),
    windows AS (
        SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS eight
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
    by_windows AS (
        SELECT doc_id, count(DISTINCT place - step) AS n_covered
        FROM (FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1), range(8) t(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT base_failed AND n_words - n_removed_words >= 20 AND 2 * n_removed_words <= n_words AS kept,
           n_removed_words, n_removed_lines
    FROM docs JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)"""
