"""DuckDB SQL equivalents of the queries in ``words``."""

from wordtide.plans.common_sql import DOCUMENT_WORDS, LINE_WORDS, window

DOCUMENT_WORD_COUNTS = f"""
WITH {DOCUMENT_WORDS}
SELECT word, count(*) AS count FROM document_words GROUP BY word
"""

FILTERED_WORD_COUNTS = f"""
WITH {LINE_WORDS}
SELECT word, count(*) AS count FROM line_words
WHERE regexp_full_match(word, 'Flourish|stomach') GROUP BY word
"""

WINDOWED_WORD_COUNT_BATCH = f"""
WITH {LINE_WORDS}
SELECT word, count(*) AS count, min(written_at) AS window_timestamp,
    {window("1 minute", "written_at")} AS window_start
FROM line_words WHERE written_at IS NOT NULL GROUP BY ALL
"""

FILE_LINE_METRICS = rf"""
WITH {LINE_WORDS},
per_file AS (
    SELECT file_path, count(*) AS lines,
        count(*) FILTER (regexp_full_match(value, '[\x00-\x20]*')) AS empty_lines
    FROM text_lines GROUP BY file_path
)
SELECT file_path, lines, empty_lines, count(word) AS words, count(DISTINCT word) AS distinct_words
FROM per_file LEFT JOIN line_words USING (file_path) GROUP BY ALL
"""

# Only equivalent for regex patterns with the same semantics in Java and DuckDB.
FILTER_MATCH_METRICS = f"""
WITH {LINE_WORDS},
counts AS (SELECT word, count(*) AS count FROM line_words GROUP BY word),
usable AS MATERIALIZED (FROM filter_patterns WHERE try(regexp_full_match('', pattern)) IS NOT NULL),
tested AS (
    SELECT pattern_id, count, regexp_full_match(word, pattern) AS passes FROM usable, counts
),
reach AS (
    SELECT pattern_id, count(*) FILTER (passes) AS matched_words,
        count(*) FILTER (NOT passes) AS unmatched_words,
        coalesce(sum(count) FILTER (passes), 0)::BIGINT AS matched_occurrences
    FROM usable LEFT JOIN tested USING (pattern_id) GROUP BY pattern_id
)
SELECT pattern_id, matched_words IS NOT NULL AS valid, matched_words, unmatched_words,
    matched_occurrences
FROM filter_patterns LEFT JOIN reach USING (pattern_id)
"""

WORD_FREQUENCY_RANKS = f"""
SELECT word, count, row_number() OVER ranking AS rank,
    sum(count) OVER ranking / sum(count) OVER () AS coverage
FROM ({DOCUMENT_WORD_COUNTS}) WINDOW ranking AS (ORDER BY count DESC, word)
"""

WORD_PAIR_COUNTS = f"""
WITH {LINE_WORDS},
pairs AS (
    SELECT word,
        lead(word) OVER (PARTITION BY file_path ORDER BY line_no, line_id, pos) AS next_word
    FROM line_words
)
SELECT word, next_word, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs WHERE next_word IS NOT NULL GROUP BY word, next_word
"""

FILE_KEYWORDS = f"""
WITH {LINE_WORDS},
counts AS (SELECT file_path, lower(word) AS word, count(*) AS count FROM line_words GROUP BY ALL),
scored AS (
    SELECT *, count * ln((SELECT count(DISTINCT file_path) FROM text_lines)
        / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT file_path,
    (row_number() OVER (PARTITION BY file_path ORDER BY round(score, 6) DESC, word))::INT AS rank,
    word, count, score
FROM scored QUALIFY rank <= 10
"""

WORD_CONCORDANCE = f"""
WITH {LINE_WORDS}
SELECT line_id, pos::INT AS pos, file_path, line_no, word,
    coalesce(string_agg(word, ' ') OVER (file ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
        AS left_context,
    coalesce(string_agg(word, ' ') OVER (file ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
        AS right_context
FROM line_words WINDOW file AS (PARTITION BY file_path ORDER BY line_no, line_id, pos)
QUALIFY regexp_full_match(word, 'Flourish|stomach')
"""

WORD_FILE_INDEX = f"""
WITH {LINE_WORDS}
SELECT word, file_path, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos,
    count(*) OVER (PARTITION BY word) AS files
FROM line_words GROUP BY word, file_path
"""
