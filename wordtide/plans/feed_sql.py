"""DuckDB reference SQL for the queries in ``feed``."""

from wordtide.plans.common_sql import POSTS, to_utc, window

PUBLISH_FILE_LINES = """
SELECT value, floor(epoch_us(written_at) / 1000)::BIGINT::VARCHAR AS event_ms
FROM text_lines WHERE value <> ''
"""

RECONCILE_PUBLISHED_LINES = """
WITH both_sides AS (
    SELECT value, true AS expected FROM text_lines WHERE value <> ''
    UNION ALL SELECT any_value(value), false FROM line_messages GROUP BY message_id
)
SELECT value, count(*) FILTER (expected) AS expected_count,
    count(*) FILTER (NOT expected) AS actual_count,
    CASE WHEN actual_count < expected_count THEN 'missing' ELSE 'surplus' END AS status
FROM both_sides GROUP BY value HAVING expected_count <> actual_count
"""

QUARANTINE_BAD_MESSAGES = rf"""
WITH {POSTS}
SELECT delivery_id, publish_time,
    CASE WHEN regexp_full_match(coalesce(value, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN body IS NULL THEN 'malformed'
        WHEN text IS NULL THEN 'no_text'
        ELSE 'no_lang' END AS reason,
    value
FROM messages WHERE text IS NULL OR lang IS NULL
"""

FEED_HEALTH_BY_MINUTE = f"""
WITH {POSTS},
minutes AS (
    SELECT {window("1 minute")} AS minute_start, count(*) AS deliveries,
        count(DISTINCT message_id) AS messages, count(DISTINCT account_id) AS accounts,
        count(*) FILTER (text IS NOT NULL AND lang IS NOT NULL) AS posts,
        max(epoch_us(receive_time) - epoch_us(publish_time)) AS max_lag_us
    FROM messages GROUP BY ALL
)
SELECT *, date_diff('minute', lag(minute_start) OVER (ORDER BY minute_start), minute_start) - 1
    AS silent_minutes_before
FROM minutes
"""

LATENESS_LOSS_BY_DELAY = f"""
WITH arrivals AS (
    SELECT {window("30 seconds", to_utc("publish_time"))} + INTERVAL 30 SECOND AS window_end,
        max({to_utc("publish_time")}) OVER (
            ORDER BY epoch_us(receive_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS frontier
    FROM post_messages
),
outcomes AS (
    SELECT delay_seconds, window_end, frontier - to_seconds(delay_seconds) >= window_end AS is_lost
    FROM (SELECT unnest([0, 5, 30, 120, 600, 1800]) AS delay_seconds) LEFT JOIN arrivals ON true
)
SELECT delay_seconds, count(window_end) AS deliveries, count(*) FILTER (is_lost) AS lost,
    count(DISTINCT window_end) FILTER (is_lost) AS windows_hit
FROM outcomes GROUP BY delay_seconds
"""
