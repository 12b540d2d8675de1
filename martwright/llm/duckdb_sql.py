"""DuckDB reference SQL over the corpus tables, for the corpus queries that have an exact expected result."""

import string


def _words(pattern: str) -> str:
    lowered = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowered}, '{pattern}') AS words"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_PLAIN_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS}, least(len(words), 10) AS width FROM benchmark WHERE width > 0),
item_windows AS (
    SELECT item_id, unnest([words[place : place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS wording
    FROM items),
text_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_place,
           unnest([words[place : place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS wording
    FROM texts, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first_place, first_place + width)) AS place
          FROM text_windows JOIN item_windows USING (wording))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit NOTNULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place : place + 4], ' ')
                                  FOR place IN range(1, greatest(len(words) - 4, 1) + 1) IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sets
    UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""
