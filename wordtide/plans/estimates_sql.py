"""DuckDB reference SQL for the exact values that the queries in ``estimates`` approximate."""

from wordtide.plans.common_sql import ANNOTATED_POSTS, to_seoul_time, to_utc, window

EXACT_VOCABULARY_SIZE = f"""
WITH {ANNOTATED_POSTS},
periods AS (
    SELECT tag, token, unnest(['ten_minutes', 'hour', 'day']) AS grain,
        unnest([{window("10 minutes", "time")}, {window("1 hour", "time")},
            {window("1 day", "time")}]) AS period_start
    FROM (SELECT *, {to_seoul_time("publish_time")} AS time FROM terms)
)
SELECT grain, period_start, tag, count(*) AS occurrences, count(DISTINCT token) AS distinct_terms
FROM periods GROUP BY ALL
"""

EXACT_NOUN_REACH = f"""
WITH {ANNOTATED_POSTS}
SELECT {window("1 hour")} AS window_start, noun, count(*) AS count,
    count(DISTINCT account_id) AS accounts
FROM nouns WHERE account_id IS NOT NULL GROUP BY ALL
"""

EXACT_TERM_LOOKUP = f"""
WITH {ANNOTATED_POSTS},
timed AS (
    SELECT {window("1 hour")} AS window_start, folded AS term, pos
    FROM tokens JOIN posts ON delivery_id = id
),
wanted AS (
    FROM (SELECT window_start, count(*) AS tokens FROM timed GROUP BY ALL),
        (SELECT DISTINCT term FROM sentiment_lexicon WHERE term IS NOT NULL)
)
SELECT window_start, term, count(pos) AS occurrences, tokens
FROM wanted LEFT JOIN timed USING (window_start, term) GROUP BY ALL
"""

SORTED_DELIVERY_LAGS = f"""
SELECT {window("1 hour", to_utc("publish_time"))} AS window_start,
    coalesce(attributes['collector'], 'unknown') AS collector,
    list_sort(list((epoch_us(receive_time) - epoch_us(publish_time)) / 1e6)) AS lags
FROM post_messages GROUP BY ALL
"""
