"""DuckDB versions of the corpus reports expressible in SQL. They compare words rather than hashes."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_VERDICTS_SQL = rf"""
WITH docs AS (SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
twice AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM twice) GROUP BY doc_id
),
lines AS (
    SELECT *, lower(regexp_replace(line, '[0-9\x20\x09-\x0D]', '', 'g')) AS plain
    FROM (
        SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
        FROM docs
    )
),
judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, plain)
        > CASE WHEN length(plain) >= 200 THEN 50 ELSE 10 END AS is_frequent
    FROM lines WHERE plain <> ''
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (is_frequent) AS n_removed_lines,
        2 * sum(length(plain)) FILTER (is_frequent) > sum(length(plain)) AS depleted
    FROM judged_lines GROUP BY doc_id
),
counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed,
        coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(depleted, false) AS depleted
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted
FROM counted
"""

REPEATED_PASSAGE_REMOVALS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER w AS phrase, count(*) OVER w = 20 AS is_whole FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, word,
        is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WORDS} AS words FROM (
        SELECT doc_id,
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM docs
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 0)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
