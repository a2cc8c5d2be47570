"""DuckDB reference SQL for the queries in ``relations``."""

from wordtide.plans.common_sql import ANNOTATED_POSTS, POLARITY, json_string_at

_NOUN_PAIRS = f"""{ANNOTATED_POSTS},
held AS (SELECT DISTINCT id, noun FROM nouns),
supported AS (SELECT *, count(*) OVER (PARTITION BY noun) AS holders FROM held),
pairs AS (
    SELECT a.noun AS noun_a, b.noun AS noun_b, count(*) AS shared_posts,
        a.holders AS posts_a, b.holders AS posts_b
    FROM supported a JOIN supported b ON a.id = b.id AND a.noun < b.noun
    GROUP BY ALL HAVING shared_posts >= 3
)"""

ADJECTIVE_NOUN_PAIRS = f"""
WITH {ANNOTATED_POSTS}
SELECT n.folded AS noun, a.folded AS adj, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY n.folded) AS share
FROM nouns n JOIN tagged a ON a.id = n.id AND a.pos = n.pos - 1 AND a.tag = 'ADJ'
GROUP BY n.folded, a.folded
"""

NOUN_COOCCURRENCE = f"""
WITH {_NOUN_PAIRS}
SELECT *, shared_posts * (SELECT count(*) FROM posts) / (posts_a * posts_b) AS lift FROM pairs
"""

NOUN_CENTRALITY = f"""
WITH RECURSIVE {_NOUN_PAIRS},
edges AS MATERIALIZED (
    SELECT noun_a AS noun, noun_b AS neighbour, shared_posts FROM pairs
    UNION ALL SELECT noun_b, noun_a, shared_posts FROM pairs
),
nodes AS MATERIALIZED (
    SELECT noun, sum(shared_posts)::BIGINT AS strength, count(*) OVER () AS n
    FROM edges GROUP BY noun
),
ranks AS (
    SELECT 0 AS step, noun, 1 / n AS centrality FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / n + 0.85 * sum(centrality * shared_posts / strength)
    FROM ranks JOIN nodes USING (noun) JOIN edges USING (noun)
    WHERE step < 20 GROUP BY step, neighbour, n
)
SELECT noun, strength, centrality FROM ranks JOIN nodes USING (noun) WHERE step = 20
"""

NOUN_STORY_CLUSTERS = f"""
WITH RECURSIVE {_NOUN_PAIRS},
links AS MATERIALIZED (
    SELECT unnest([noun_a, noun_b]) AS noun, unnest([noun_b, noun_a]) AS neighbour FROM pairs
    WHERE 10 * shared_posts >= posts_a + posts_b - shared_posts
),
reached AS (
    SELECT noun, noun AS origin FROM links GROUP BY noun HAVING noun < min(neighbour)
    UNION SELECT neighbour, origin FROM reached JOIN links USING (noun) WHERE origin < neighbour
),
stories AS (SELECT noun, min(origin) AS story FROM reached GROUP BY noun)
SELECT noun, story, count(*) OVER (PARTITION BY story) AS story_size FROM stories
"""

SPREAD_SENTIMENT_WEIGHTS = f"""
WITH RECURSIVE {ANNOTATED_POSTS},
held AS (SELECT DISTINCT id, folded AS adj FROM tagged WHERE tag = 'ADJ'),
links AS MATERIALIZED (
    SELECT a.adj, b.adj AS neighbour, count(*) AS strength
    FROM held a JOIN held b ON a.id = b.id AND a.adj <> b.adj GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT adj, (weight + 100) / 200 AS seed, count(*) AS neighbours
    FROM links LEFT JOIN weights ON term = adj GROUP BY ALL
),
spread AS (
    SELECT 0 AS step, adj, coalesce(seed, 0.5::DOUBLE) AS positivity FROM nodes
    UNION ALL
    SELECT step + 1, links.adj, coalesce(seed, sum(strength * positivity) / sum(strength))
    FROM spread JOIN links ON neighbour = spread.adj JOIN nodes ON nodes.adj = links.adj
    WHERE step < 10 GROUP BY step, links.adj, seed
)
SELECT adj, neighbours, positivity FROM spread JOIN nodes USING (adj)
WHERE step = 10 AND seed IS NULL
"""

REPLY_THREAD_SENTIMENT = f"""
WITH RECURSIVE {ANNOTATED_POSTS},
kept AS MATERIALIZED (
    SELECT {json_string_at("id_str")} AS post_id, {json_string_at("in_reply_to_status_id_str")} AS parent,
        weight_sum, abs_weight_sum
    FROM posts JOIN weighed ON id = delivery_id WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivery_id) = 1
),
threads AS (
    SELECT post_id, post_id AS root_id, 0 AS steps FROM kept
    WHERE parent IS NULL OR parent NOT IN (SELECT post_id FROM kept)
    UNION ALL
    SELECT kept.post_id, root_id, steps + 1 FROM threads JOIN kept ON parent = threads.post_id
)
SELECT root_id, count(*) AS posts, max(steps) AS depth, {POLARITY} AS polarity
FROM threads JOIN kept USING (post_id) GROUP BY root_id HAVING count(*) > 1
"""

ENTITY_DESCRIPTORS = f"""
WITH {ANNOTATED_POSTS},
near AS (
    SELECT name, type, folded AS adj, count(*) AS count FROM mentions JOIN tagged USING (id)
    WHERE tag = 'ADJ'
        AND (start - pos BETWEEN 1 AND 5 OR pos - (start + length - 1) BETWEEN 1 AND 5)
    GROUP BY ALL
)
SELECT name, type,
    (row_number() OVER (PARTITION BY name, type ORDER BY count DESC, adj))::INT AS rank, adj, count
FROM near QUALIFY rank <= 5
"""

ENTITY_COMENTIONS = f"""
WITH {ANNOTATED_POSTS}
SELECT a.name AS name_a, a.type AS type_a, b.name AS name_b, b.type AS type_b, count(*) AS posts,
    count(DISTINCT account_id) AS accounts, min(publish_time) AS first_seen,
    max(publish_time) AS last_seen
FROM entities a JOIN entities b USING (id) JOIN posts ON delivery_id = id
WHERE [a.name, a.type] < [b.name, b.type] GROUP BY ALL
"""
