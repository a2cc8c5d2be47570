"""Shared expressions and CTEs for the DuckDB reference queries.

Each CTE constant includes the CTEs it depends on, unless its comment lists a prerequisite.
Instants are returned as timezone-naive timestamps in UTC.
"""


def to_utc(instant: str) -> str:
    return f"timezone('UTC', {instant})"


def window(duration: str, timestamp: str = "publish_time") -> str:
    return f"time_bucket(INTERVAL '{duration}', {timestamp}, TIMESTAMP '1970-01-01')"


def to_seoul_time(timestamp: str) -> str:
    return f"timezone('Asia/Seoul', timezone('UTC', {timestamp}))"


def unicode_lower(text: str) -> str:
    """Lowercase per Unicode, first handling two special cases that DuckDB's 1:1 mapping misses."""
    final_sigma = (
        rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ($|\PL)', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def json_string_at(path: str) -> str:
    return f"CASE WHEN json_type(body, '$.{path}') = 'VARCHAR' THEN body ->> '$.{path}' END"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def guessed_tag(lower_token: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({lower_token}, '[0-9]+') THEN 'NUM'
        WHEN NOT regexp_matches({lower_token}, '[\pL\pN]') THEN 'PUNCT'
        WHEN {lower_token} LIKE '%ly' THEN 'ADV'
        WHEN regexp_matches({lower_token}, '(ing|ed)$') THEN 'VERB'
        WHEN regexp_matches({lower_token}, '(ble|ful|ous|ive|less)$') THEN 'ADJ'
        ELSE 'NOUN' END"""


def _json_object_pattern(depth: int) -> str:
    nested = f"|{_json_object_pattern(depth - 1)}" if depth else ""
    return rf"""\{{(?:{JSON_STRING_PATTERN}|[^{{}}"]{nested})*\}}"""


JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
WORD_PATTERN = "'[a-zA-Z'']+'"
TOKEN_PATTERN = r"https?://[^ \t\r\n]+|[\pL\pM\pN_]+(?:''\pL+)*|[^ \t\r\n]"
TREND_DATE = to_seoul_time(window("30 seconds"))
IS_NOUN = "(tag = 'NOUN' AND token <> '#' AND NOT starts_with(token, 'http'))"
IS_TERM = f"(tag = 'ADJ' OR {IS_NOUN})"
POLARITY = safe_divide("sum(weight_sum)", "sum(abs_weight_sum)")
CREATED_AT = to_utc(rf"""try_strptime(regexp_extract({json_string_at("created_at")},
        '^[A-Za-z]{{3}} ([A-Za-z]{{3}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}})$', 1),
        '%b %d %H:%M:%S %z %Y')""")

LINE_WORDS = f"""
line_words AS (
    SELECT line_id, file_path, line_no, {to_utc("written_at")} AS written_at,
        unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos
    FROM (SELECT *, regexp_extract_all(value, {WORD_PATTERN}) AS words FROM text_lines)
)"""

DOCUMENT_WORDS = f"""
document_words AS (SELECT unnest(regexp_extract_all(text, {WORD_PATTERN})) AS word FROM documents)"""

# DuckDB rejects text after a JSON object but accepts trailing commas, NaN and duplicate keys.
POSTS = rf"""
candidates AS (
    SELECT *, regexp_extract(value, '^[ \t\r\n]*({_json_object_pattern(8)})', 1) AS candidate
    FROM post_messages
),
well_formed AS MATERIALIZED (
    SELECT delivery_id, candidate AS body FROM candidates
    WHERE json_valid(candidate) AND NOT regexp_matches(
        regexp_replace(candidate, '{JSON_STRING_PATTERN}', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
),
objects AS (
    FROM well_formed WHERE list_bool_and([
        len(names) = list_unique(names) FOR names IN [json_keys(body)] || json_keys(body, '$.**')
    ])
),
messages AS (
    SELECT delivery_id, message_id, account_id, value, body,
        {to_utc("publish_time")} AS publish_time, {to_utc("receive_time")} AS receive_time,
        {json_string_at("text")} AS text, {json_string_at("lang")} AS lang
    FROM post_messages LEFT JOIN objects USING (delivery_id)
),
posts AS (FROM messages WHERE text IS NOT NULL AND lang IS NOT NULL)"""

TAGS = """
tags AS (
    SELECT term, min(tag) AS tag FROM tag_lexicon WHERE term IS NOT NULL
    GROUP BY term HAVING count(DISTINCT tag) = 1
)"""

# Must follow TAGS.
EDITED_TAGS = """
last_edits AS (
    SELECT term, tag, edit_id FROM lexicon_edits
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_tags AS (
    SELECT term, tag, NULL::BIGINT AS edit_id FROM tags ANTI JOIN last_edits USING (term)
    UNION ALL SELECT term, tag, edit_id FROM last_edits WHERE tag IS NOT NULL
)"""

# Must follow a "texts" CTE with the columns id and text.
ANNOTATION = rf"""
pieces AS (
    SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) - 1 AS pos
    FROM (SELECT id, regexp_extract_all(text, '[ \t\r\n]*(?:{TOKEN_PATTERN})') AS parts FROM texts)
),
tokens AS (
    SELECT id, pos::INT AS pos, piece, ltrim(piece, E' \t\r\n') AS token, {unicode_lower("token")} AS folded
    FROM pieces
),
offsets AS (
    SELECT id, pos,
        (sum(width) OVER (PARTITION BY id ORDER BY pos) - width + indent)::INT AS begin_offset
    FROM (
        SELECT id, pos, length(piece) - length(token) AS indent,
            length(regexp_replace(piece, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS width
        FROM tokens
    )
),{TAGS},
tagged AS (
    SELECT id, pos, token, folded, tags.tag IS NULL AS guessed,
        coalesce(tags.tag, {guessed_tag("folded")}) AS tag
    FROM tokens LEFT JOIN tags ON term = folded
),
weights AS (
    SELECT term, min(weight) AS weight FROM sentiment_lexicon WHERE term IS NOT NULL
    GROUP BY term HAVING count(DISTINCT weight) = 1
),
weighed AS (
    SELECT id, count(weight) AS matches, coalesce(sum(weight), 0)::BIGINT AS weight_sum,
        coalesce(sum(abs(weight)), 0)::BIGINT AS abs_weight_sum
    FROM texts LEFT JOIN tokens USING (id) LEFT JOIN weights ON term = folded GROUP BY id
),
moods AS (
    SELECT id, matches, {safe_divide("weight_sum", "abs_weight_sum")} AS polarity,
        {safe_divide("weight_sum", "100 * matches")} AS score, abs_weight_sum / 100 AS magnitude
    FROM weighed
),
phrases AS (
    SELECT string_split(phrase, ' ') AS parts, min(name) AS name, min(type) AS type FROM gazetteer
    WHERE phrase IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL
    GROUP BY phrase HAVING count(DISTINCT (name, type)) = 1
),
attempts AS (
    SELECT id, pos AS start, parts, name, type, unnest(parts) AS folded,
        pos + generate_subscripts(parts, 1) - 1 AS pos
    FROM tokens JOIN phrases ON folded = parts[1]
),
phrase_matches AS (
    SELECT id, start, len(parts) AS length, name, type
    FROM attempts JOIN tokens USING (id, pos, folded)
    GROUP BY id, start, parts, name, type HAVING count(*) = len(parts)
),
mentions AS (
    FROM phrase_matches QUALIFY row_number() OVER (PARTITION BY id, start ORDER BY length DESC) = 1
),
entities AS (
    SELECT id, name, type, count(*) AS mentions,
        count(*) / sum(count(*)) OVER (PARTITION BY id) AS salience
    FROM mentions GROUP BY id, name, type
)"""


def annotated_posts(text: str = "text") -> str:
    """Return POSTS and ANNOTATION, plus ``terms`` and ``nouns`` CTEs joined with post columns."""
    return f"""{POSTS},
texts AS (SELECT delivery_id AS id, {text} AS text FROM posts),{ANNOTATION},
terms AS (
    SELECT id, account_id, publish_time, receive_time, lang, pos, tag, token, folded
    FROM tagged JOIN posts ON delivery_id = id WHERE {IS_TERM}
),
nouns AS (SELECT *, token AS noun FROM terms WHERE tag = 'NOUN')"""


ANNOTATED_POSTS = annotated_posts()

# Must follow ANNOTATED_POSTS.
TRENDS = f"""
trends AS (
    SELECT {TREND_DATE} AS date, tag, token AS term, count(*) AS count FROM terms GROUP BY ALL
)"""

HASHTAGS = rf"""{POSTS},
hashtags AS (
    SELECT delivery_id, account_id, publish_time, {unicode_lower("name")} AS hashtag
    FROM (
        SELECT *,
            unnest(regexp_extract_all(' ' || text, '[^\pL\pM\pN_]#([\pL\pM\pN_]+)', 1)) AS name
        FROM posts
    )
)"""


def noun_counts(duration: str) -> str:
    """Return ANNOTATED_POSTS plus a ``counts`` CTE that counts each noun per window."""
    return f"""{ANNOTATED_POSTS},
counts AS (
    SELECT {window(duration)} AS window_start, noun, count(*) AS count FROM nouns GROUP BY ALL
)"""
