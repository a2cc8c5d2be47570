"""DuckDB reference SQL for the queries in ``trends``."""

from wordtide.plans.common_sql import (
    ANNOTATED_POSTS,
    CREATED_AT,
    EDITED_TAGS,
    HASHTAGS,
    IS_NOUN,
    IS_TERM,
    POLARITY,
    POSTS,
    TREND_DATE,
    TRENDS,
    annotated_posts,
    unicode_lower,
    guessed_tag,
    noun_counts,
    to_seoul_time,
    window,
)

TERM_TRENDS = (
    f"WITH {ANNOTATED_POSTS},{TRENDS} SELECT date, tag, term, count FROM trends"
)

TREND_BACKFILL = f"""
WITH {ANNOTATED_POSTS},
first_deliveries AS (
    SELECT delivery_id AS id, coalesce({CREATED_AT}, publish_time) AS written FROM posts
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivery_id) = 1
)
SELECT {to_seoul_time(window("30 seconds", "written"))} AS date, tag, token AS term, count(*) AS count
FROM terms JOIN first_deliveries USING (id) GROUP BY ALL
"""

RETAG_TREND_CORRECTIONS = f"""
WITH {ANNOTATED_POSTS},{EDITED_TAGS},
retagged AS (
    SELECT publish_time, token, coalesce(tag, {guessed_tag("folded")}) AS tag
    FROM tokens JOIN posts ON delivery_id = id LEFT JOIN edited_tags ON term = folded
),
both_sides AS (
    SELECT publish_time, tag, token, true AS is_old FROM terms
    UNION ALL SELECT publish_time, tag, token, false FROM retagged WHERE {IS_TERM}
)
SELECT {TREND_DATE} AS date, tag, token AS term, count(*) FILTER (is_old) AS old_count,
    count(*) FILTER (NOT is_old) AS new_count
FROM both_sides GROUP BY ALL HAVING old_count <> new_count
"""

TREND_ROLLUP = f"""
WITH {ANNOTATED_POSTS},{TRENDS}
SELECT grain, date_trunc(grain, date)::TIMESTAMP AS period_start, tag, term,
    sum(t.count)::BIGINT AS count, count(*) AS active_windows, max(t.count) AS peak_count,
    first(date ORDER BY t.count DESC, date) AS peak_date
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM trends) t GROUP BY ALL
"""

TOP_TERMS_PER_WINDOW = f"""
WITH {ANNOTATED_POSTS},{TRENDS}
SELECT date, tag, (row_number() OVER (same ORDER BY count DESC, term))::INT AS rank, term, count,
    count / sum(count) OVER same AS share
FROM trends WINDOW same AS (PARTITION BY date, tag) QUALIFY rank <= 10
"""

NOUN_RANK_MOVERS = f"""
WITH {noun_counts("10 minutes")},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, noun) AS rank
    FROM counts
)
SELECT later.window_start, later.rank, later.noun, later.count, earlier.rank AS previous_rank,
    coalesce(earlier.count, 0) AS previous_count, earlier.rank - later.rank AS climb
FROM ranked later LEFT JOIN ranked earlier
    ON earlier.noun = later.noun AND earlier.window_start = later.window_start - INTERVAL 10 MINUTE
WHERE later.rank <= 20
"""

TOP_NOUN_SERIES = f"""
WITH {noun_counts("1 minute")},
leaders AS (SELECT noun FROM counts GROUP BY noun ORDER BY sum(count) DESC, noun LIMIT 100),
filled AS (
    SELECT noun, window_start, coalesce(count, 0) AS count
    FROM (FROM leaders, (SELECT DISTINCT window_start FROM counts))
    LEFT JOIN counts USING (noun, window_start)
)
SELECT *, sum(count) OVER (series RANGE INTERVAL 9 MINUTE PRECEDING) / 10 AS moving_mean,
    (sum(count) OVER series)::BIGINT AS running_total
FROM filled WINDOW series AS (PARTITION BY noun ORDER BY window_start)
"""

VOCABULARY_DRIFT = f"""
WITH {noun_counts("10 minutes")},
before AS (
    SELECT window_start + INTERVAL 10 MINUTE AS window_start, noun, count AS old FROM counts
),
before_sizes AS (
    SELECT window_start, count(*) AS old_nouns, sqrt(sum(old * old)) AS old_norm
    FROM before GROUP BY window_start
)
SELECT window_start, count(*) AS nouns, count(*) - count(old) AS entered,
    coalesce(old_nouns, 0) - count(old) AS dropped,
    sum(count * coalesce(old, 0)) / (sqrt(sum(count * count)) * old_norm) AS similarity
FROM counts LEFT JOIN before USING (window_start, noun) LEFT JOIN before_sizes USING (window_start)
GROUP BY window_start, old_nouns, old_norm
"""

TRENDS_BY_LANGUAGE = f"""
WITH {annotated_posts(unicode_lower("text"))}
SELECT {TREND_DATE} AS date, {unicode_lower("lang")} AS lang, tag, token AS term, count(*) AS count
FROM terms GROUP BY ALL
"""

HASHTAG_TRENDS = f"""
WITH {HASHTAGS}
SELECT {window("5 minutes")} AS window_start, hashtag, count(*) AS uses,
    count(DISTINCT delivery_id) AS posts, count(DISTINCT account_id) AS accounts
FROM hashtags GROUP BY ALL
"""

EMOTICON_TRENDS = rf"""
WITH {POSTS},
found AS (
    SELECT publish_time, unnest(regexp_extract_all(
        text, ':\)|:\(|[\x{{2600}}-\x{{27BF}}\x{{1F300}}-\x{{1FAFF}}]')) AS emoticon
    FROM posts
)
SELECT {TREND_DATE} AS date, emoticon, count(*) AS count
FROM found WHERE NOT regexp_matches(emoticon, '[\x{{1F3FB}}-\x{{1F3FF}}]') GROUP BY ALL
"""

NOUN_PHRASE_TRENDS = f"""
WITH {ANNOTATED_POSTS},
marked AS (
    SELECT id, string_agg(
        CASE WHEN {IS_NOUN} THEN ' N' WHEN tag = 'ADJ' THEN ' A' ELSE ' X' END || folded,
        '' ORDER BY pos) AS line
    FROM tagged GROUP BY id
),
runs AS (
    SELECT id, unnest(regexp_extract_all(line, '(?: A[^ ]+)*(?: N[^ ]+)+')) AS run FROM marked
),
found AS (SELECT id, regexp_replace(run, ' [AN]', ' ', 'g')[2:] AS phrase FROM runs)
SELECT {window("1 hour")} AS window_start, phrase, count(*) AS count, count(DISTINCT id) AS posts
FROM found JOIN posts ON delivery_id = id WHERE contains(phrase, ' ') GROUP BY ALL
"""

TREND_ACCOUNT_CONCENTRATION = f"""
WITH {ANNOTATED_POSTS},
per_account AS (
    SELECT {window("10 minutes")} AS window_start, noun, account_id, count(*) AS uses
    FROM nouns WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, noun, sum(uses)::BIGINT AS count, count(*) AS accounts,
    first(account_id ORDER BY uses DESC, account_id) AS top_account_id,
    max(uses) / sum(uses) AS top_share
FROM per_account GROUP BY window_start, noun
"""

NOUN_SENTIMENT = f"""
WITH {ANNOTATED_POSTS}
SELECT {window("1 hour")} AS window_start, noun, count(*) AS posts,
    count(*) FILTER (weight_sum > 0) AS positive_posts,
    count(*) FILTER (weight_sum < 0) AS negative_posts, {POLARITY} AS polarity
FROM (SELECT DISTINCT id, publish_time, noun FROM nouns) JOIN weighed USING (id) GROUP BY ALL
"""
