"""DuckDB reference queries for the corpus logic expressible in SQL. Not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS = rf"regexp_extract_all({_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

FREQUENT_LINE_REMOVAL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_lower("line")}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_lower(_TEXT)} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)"""

BASE_LICENSE_PHRASES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
           FROM split),
named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public'
             AND lead(word, 2) OVER text = 'license' THEN 'gpl' END AS label
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (doc_id) GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_WORDS} AS words, least(13, len(words)) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest(list_transform(range(len(words) - width + 1),
               lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS phrase
    FROM items WHERE width > 0),
passages AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest(list_transform(range(len(words) - width + 1),
               lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
