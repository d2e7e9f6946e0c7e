"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

TEXTS_WITHOUT_BOILERPLATE = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
  FROM lines),
shared AS (SELECT key, TRUE AS goes FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""

BENCHMARK_OVERLAPS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
  SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width,
    unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
  FROM items WHERE len(words) > 0),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
stretches AS (
  SELECT doc_id, place, width, string_agg(word, ' ') OVER (
    PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
  FROM tokens, (SELECT DISTINCT width FROM windows)),
hit_words AS (
  SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM stretches JOIN windows USING (passage, width)),
hits AS (
  SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item)) AS found FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(list_count(found), 0) AS n_items,
  sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
  coalesce(20 * n >= len(words), FALSE) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
