"""DuckDB reference implementations of the corpus queries that SQL can express, used as an independent check."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
starts AS (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, lower(coalesce(array_to_string(words[start : start + 4], ' '), '')) AS shingle FROM starts
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT own.doc_id, other.doc_id AS other_id FROM sized own JOIN sized other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, min(other_id) AS class_id, count(*) AS class_size, n_links, doc_id = class_id AS kept
FROM reached JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id, n_links
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words
),
starts AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

# Omits the text checksum because DuckDB has no CRC-32 function.
BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()) AS shard FROM sized
)
SELECT doc_id, size, 'bytes' AS law, shard::INT AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INT AS grown_shard
FROM cut
"""
