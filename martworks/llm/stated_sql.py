"""Independent DuckDB SQL reference implementations of the exact parts of the corpus queries. Tests compare the two."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 12], ' ') AS passage
    FROM split, range(1, len(words) - 11) AS starts(start)
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, list(DISTINCT start + step) AS places FROM repeated, range(13) AS steps(step) GROUP BY doc_id
), kept AS (
    SELECT doc_id, words,
           list_filter(words, lambda word, place: NOT coalesce(list_contains(places, place), false)) AS rest
    FROM split LEFT JOIN removed USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, len(words) - len(rest) AS n_removed,
       sha256(coalesce(array_to_string(rest, ' '), '')) AS kept_sha256
FROM kept
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item_id, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM items, range(1, len(words) - width + 2) AS starts(start)
), doc_windows AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM docs, (SELECT DISTINCT width FROM items), range(1, len(words) - width + 2) AS starts(start)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM doc_windows JOIN item_windows USING (passage), range(start, start + width) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM split, range(1, greatest(len(words) - 3, 2)) AS starts(start) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS linked FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, linked FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, start FROM split, range(1, len(words) - 1) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[start:start + 2], ' ')) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS places FROM repeats, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Match both cases explicitly, since the case-insensitive flag would also match the Unicode long s and Kelvin sign.
_SECRET_NAME_PATTERN = "".join(
    f"[{char}{char.upper()}]" if char.isalpha() else char
    for char in "password|passwd|secret|token|api_?key"
)

PATTERN_SECRET_COUNTS_SQL = f"""
WITH kinds(place, kind, pattern, shortest) AS (
    VALUES (1, 'assign', '({_SECRET_NAME_PATTERN})["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 8),
           (2, 'access', '()(AKIA[A-Z0-9]+)', 16),
           (3, 'hex', '()([0-9a-f]+)', 32)
), split AS (
    SELECT *, string_split_regex(body, pattern) AS gaps
    FROM (SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body FROM documents), kinds
), matches AS (
    SELECT row_no, doc_id, place, kind, generate_subscripts(gaps, 1) AS match_no, length(unnest(gaps)) AS skipped,
           length(unnest(regexp_extract_all(body, pattern))) AS width,
           length(unnest(regexp_extract_all(body, pattern, 2))) >= shortest AS is_secret
    FROM split
), spans AS (
    SELECT *, sum(skipped + width) OVER (PARTITION BY row_no, place ORDER BY match_no) - width AS start FROM matches
)
SELECT doc_id,
       count(*) FILTER (is_secret AND kind = 'assign') AS n_assign,
       count(*) FILTER (is_secret AND kind = 'access') AS n_access,
       count(*) FILTER (is_secret AND kind = 'hex') AS n_hex,
       sha256(coalesce(
           string_agg(concat_ws(':', kind, start, start + width), ',' ORDER BY start, place) FILTER (is_secret),
           '')) AS base_sha256
FROM spans GROUP BY row_no, doc_id
"""

ARCHIVE_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""
