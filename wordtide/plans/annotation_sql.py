"""DuckDB reference SQL for the queries in ``annotation``."""

from wordtide.plans.common_sql import ANNOTATED_POSTS, ANNOTATION, POSTS

_TERM_LISTS = f"""{ANNOTATED_POSTS},
lists AS (
    SELECT id, coalesce(list(token ORDER BY pos) FILTER (tag = 'NOUN'), []) AS nouns,
        coalesce(list(token ORDER BY pos) FILTER (tag = 'ADJ'), []) AS adjs
    FROM texts LEFT JOIN tagged USING (id) GROUP BY id
)"""

PARSE_POSTS = f"WITH {POSTS} SELECT delivery_id, publish_time, text, lang FROM posts"

TOKENIZE_POSTS = f"""
WITH {ANNOTATED_POSTS}
SELECT id AS delivery_id, pos, token, begin_offset FROM tokens JOIN offsets USING (id, pos)
"""

TAG_TOKENS = (
    f"WITH {ANNOTATED_POSTS} SELECT id AS delivery_id, pos, token, tag FROM tagged"
)

TERMS_BY_TAG = f"""
WITH {_TERM_LISTS}
SELECT id AS delivery_id, 'NOUN' AS tag, nouns AS terms FROM lists
UNION ALL SELECT id, 'ADJ', adjs FROM lists
"""

NOUN_TERMS = f"WITH {ANNOTATED_POSTS} SELECT id AS delivery_id, noun AS term FROM nouns"

ADJECTIVE_TERMS = f"""
WITH {ANNOTATED_POSTS} SELECT id AS delivery_id, token AS term FROM tagged WHERE tag = 'ADJ'
"""

POST_SENTIMENT = f"""
WITH {ANNOTATED_POSTS} SELECT id AS delivery_id, matches, polarity, score, magnitude FROM moods
"""

POST_ENTITIES = f"""
WITH {ANNOTATED_POSTS} SELECT id AS delivery_id, name, type, mentions, salience FROM entities
"""

ANALYZE_POSTS = f"""
WITH {_TERM_LISTS}
SELECT id AS delivery_id, nouns, adjs, []::VARCHAR[] AS emoticons, polarity
FROM lists JOIN moods USING (id)
"""

ANNOTATE_DOCUMENTS = f"""
WITH texts AS (SELECT doc_id AS id, text FROM documents),{ANNOTATION},
token_lists AS (
    SELECT id, list(struct_pack(token, tag, begin_offset) ORDER BY pos) AS token_list
    FROM tagged JOIN offsets USING (id, pos) GROUP BY id
),
entity_lists AS (
    SELECT id, list(struct_pack(name, type, mentions) ORDER BY name, type) AS entity_list
    FROM entities GROUP BY id
)
SELECT id AS doc_id, coalesce(token_list, []) AS tokens, polarity, score, magnitude,
    coalesce(entity_list, []) AS entities
FROM moods LEFT JOIN token_lists USING (id) LEFT JOIN entity_lists USING (id)
"""
