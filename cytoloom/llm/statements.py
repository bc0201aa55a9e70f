"""Reference DuckDB queries that define the expected output of corpus jobs, for docs and tests."""

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

# The columns of ``quality_verdicts`` that do not depend on the line rules.
BASE_QUALITY_MEASURES_SQL = rf"""
WITH texts AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8),
repeated AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(8) steps(step) GROUP BY 1),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

# Reference for ``near_duplicates`` that compares all pairs of documents sharing a shingle.
NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, len(words) AS n_words,
           translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS word
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, dst FROM reach JOIN links ON other = src)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) AS component_size
FROM reach GROUP BY doc_id
"""
