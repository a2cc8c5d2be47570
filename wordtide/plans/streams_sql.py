"""DuckDB reference SQL for the queries in ``streams``."""

from wordtide.plans.common_sql import (
    ANNOTATED_POSTS,
    CREATED_AT,
    HASHTAGS,
    LINE_WORDS,
    POLARITY,
    POSTS,
    TREND_DATE,
    WORD_PATTERN,
    noun_counts,
    json_string_at,
    to_utc,
    window,
)
from wordtide.plans.trends_sql import TERM_TRENDS

_MESSAGE_WORDS = f"""
message_words AS (
    SELECT message_id, {to_utc("publish_time")} AS publish_time, attributes,
        unnest(regexp_extract_all(value, {WORD_PATTERN})) AS word
    FROM topic
)"""

TERM_TRENDS_STREAM = TERM_TRENDS

# Assumes the whole topic is read in a single micro-batch, so the watermark drops no posts.
WATERMARKED_TERM_TRENDS_STREAM = TERM_TRENDS

TREND_LEDGER_STREAM = f"""
WITH {ANNOTATED_POSTS}
SELECT {TREND_DATE} AS date, tag, token AS term,
    {window("30 seconds", "greatest(publish_time, receive_time)")} + INTERVAL 30 SECOND AS due_at,
    count(*) AS count
FROM terms GROUP BY ALL
"""

SLIDING_NOUN_TRENDS_STREAM = f"""
WITH {ANNOTATED_POSTS},
copies AS (
    SELECT {window("1 minute")} - to_minutes(unnest(range(5))) AS window_start, noun FROM nouns
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, noun, count(*) AS count
FROM copies GROUP BY ALL
"""

LATE_POST_ROUTING_STREAM = f"""
WITH {ANNOTATED_POSTS},
routed AS (SELECT *, receive_time >= {window("30 seconds")} + INTERVAL 40 SECOND AS late FROM nouns)
SELECT {TREND_DATE} AS date, noun, count(*) FILTER (NOT late) AS on_time_count,
    count(*) FILTER (late) AS late_count
FROM routed GROUP BY ALL
"""

SENTIMENT_BY_WINDOW_STREAM = f"""
WITH {ANNOTATED_POSTS}
SELECT {TREND_DATE} AS date, lang, count(*) AS posts,
    count(*) FILTER (weight_sum > 0) AS positive_posts,
    count(*) FILTER (weight_sum < 0) AS negative_posts,
    {POLARITY} AS polarity, sum(abs_weight_sum) / 100 AS magnitude
FROM posts JOIN weighed ON id = delivery_id GROUP BY ALL
"""

ENTITY_TRENDS_STREAM = f"""
WITH {ANNOTATED_POSTS}
SELECT {window("5 minutes")} AS window_start, name, type, sum(e.mentions)::BIGINT AS mentions,
    count(*) AS posts, avg(salience) AS mean_salience, {POLARITY} AS polarity
FROM entities e JOIN weighed USING (id) JOIN posts ON delivery_id = id GROUP BY ALL
"""

NOUN_BURST_ALERTS_STREAM = f"""
WITH {noun_counts("5 minutes")},
compared AS (
    SELECT c.window_start, c.noun, c.count, coalesce(sum(past.count), 0) AS before
    FROM counts c LEFT JOIN counts past ON past.noun = c.noun
        AND past.window_start >= c.window_start - INTERVAL 30 MINUTE
        AND past.window_start < c.window_start
    GROUP BY ALL
)
SELECT window_start, noun, count, before / 6 AS baseline FROM compared
WHERE count >= 5 AND 6 * count >= 4 * before
    AND window_start >= (SELECT min(window_start) FROM counts) + INTERVAL 30 MINUTE
"""

NEW_NOUNS_STREAM = f"""
WITH {ANNOTATED_POSTS}
SELECT noun, min(publish_time) AS first_seen,
    first(id ORDER BY publish_time, id) AS first_delivery_id,
    list(publish_time ORDER BY publish_time)[10] AS caught_on_at, count(*) AS posts
FROM (SELECT DISTINCT noun, id, publish_time FROM nouns) GROUP BY noun
"""

DECAYED_LEADERBOARD_STREAM = f"""
WITH {ANNOTATED_POSTS},
scores AS (
    SELECT noun, sum(pow(0.5, (epoch_us(as_of) - epoch_us(publish_time)) / 6e8)) AS score, as_of
    FROM (SELECT *, max(publish_time) OVER () AS as_of FROM nouns) GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, noun))::INT AS rank, noun, score, as_of
FROM scores QUALIFY rank <= 100
"""

HASHTAG_EPISODES_STREAM = f"""
WITH {HASHTAGS},
pauses AS (
    SELECT *, publish_time - lag(publish_time) OVER (PARTITION BY hashtag ORDER BY publish_time)
        > INTERVAL 2 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM hashtags)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY hashtag ORDER BY publish_time)
        AS episode
    FROM pauses
)
SELECT hashtag, min(publish_time) AS started_at, max(publish_time) AS ended_at, count(*) AS posts,
    count(DISTINCT account_id) AS accounts
FROM numbered GROUP BY hashtag, episode
"""

POST_ARCHIVE_UPSERT = f"""
WITH {POSTS},
versions AS (SELECT *, {json_string_at("id_str")} AS post_id FROM posts WHERE post_id IS NOT NULL),
deleted AS (SELECT {json_string_at("delete.status.id_str")} AS post_id FROM messages)
SELECT post_id, publish_time, {CREATED_AT} AS created_at,
    {json_string_at("user.screen_name")} AS screen_name,
    CASE WHEN json_type(body, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.user.followers_count' AS BIGINT) END AS followers,
    {json_string_at("in_reply_to_status_id_str")} AS reply_to, lang, text
FROM versions ANTI JOIN deleted USING (post_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY publish_time DESC, delivery_id DESC) = 1
"""

WINDOWED_WORD_COUNT_STREAM = f"""
WITH topic AS (FROM line_messages),{_MESSAGE_WORDS}
SELECT word, count(*) AS count, min(publish_time) AS window_timestamp,
    {window("1 minute")} AS window_start
FROM message_words GROUP BY ALL
"""

EVENT_TIME_WORD_COUNT_STREAM = f"""
WITH topic AS (FROM line_messages),{_MESSAGE_WORDS},
timed AS (
    SELECT *, CASE WHEN regexp_full_match(attributes['event_ms'], '[0-9]{{1,13}}')
        THEN epoch_ms(attributes['event_ms']::BIGINT) END AS attached
    FROM message_words
)
SELECT {window("1 minute", "coalesce(attached, publish_time)")} AS window_start, word,
    count(*) AS count, count(*) FILTER (attached IS NULL) AS fallback_count
FROM timed GROUP BY ALL
"""

RUNNING_WORD_TOTALS_STREAM = f"""
WITH topic AS (SELECT DISTINCT ON (message_id) * FROM line_messages),{_MESSAGE_WORDS}
SELECT word, count(*) AS count, count(DISTINCT message_id) AS messages,
    min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM message_words GROUP BY word
"""

REPLAY_FILES_THROUGH_TOPIC = f"""
WITH {LINE_WORDS}
SELECT {window("10 minutes", "written_at")} AS window_start, word, count(*) AS count,
    floor(epoch_us(min(written_at)) / 1000)::BIGINT AS first_event_ms
FROM line_words WHERE written_at IS NOT NULL GROUP BY ALL
"""
