"""DuckDB reference SQL for the queries in ``lexicons``."""

from wordtide.plans.common_sql import (
    ANNOTATED_POSTS,
    ANNOTATION,
    EDITED_TAGS,
    TAGS,
    unicode_lower,
    guessed_tag,
)

_LABELLED = f"""
labelled AS (
    SELECT coalesce(lang, 'unknown') AS lang, {unicode_lower("token")} AS folded, tag AS true_tag
    FROM (SELECT lang, unnest(tokens, recursive := true) FROM tagged_sentences)
    WHERE token IS NOT NULL AND tag IS NOT NULL
)"""

VALIDATE_LEXICONS = f"""
WITH listed AS (
    SELECT 'tag_lexicon' AS lexicon, term AS entry, [term, tag] AS fields FROM tag_lexicon
    UNION ALL SELECT 'sentiment_lexicon', term, [term, weight::VARCHAR] FROM sentiment_lexicon
    UNION ALL SELECT 'gazetteer', phrase, [phrase, name, type] FROM gazetteer
),
complete AS (
    SELECT lexicon, entry, count(*) AS row_count, count(DISTINCT fields) AS versions
    FROM listed WHERE list_count(fields) = len(fields) GROUP BY ALL
)
SELECT lexicon, entry, 'null_field' AS problem, count(*) AS row_count
FROM listed WHERE list_count(fields) < len(fields) GROUP BY ALL
UNION ALL
SELECT lexicon, entry, CASE WHEN versions = 1 THEN 'repeated' ELSE 'conflict' END, row_count
FROM complete WHERE row_count > 1
UNION ALL
SELECT lexicon, entry, 'unmatchable', row_count FROM complete
WHERE entry = '' OR entry <> {unicode_lower("entry")} OR entry LIKE ' %' OR entry LIKE '% '
"""

MERGE_LEXICON_EDITS = (
    f"WITH {TAGS},{EDITED_TAGS} SELECT term, tag, edit_id FROM edited_tags"
)

UNKNOWN_TERMS = f"""
WITH {ANNOTATED_POSTS},
guesses AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS spelled_so FROM tagged
    WHERE guessed AND tag NOT IN ('NUM', 'PUNCT') AND NOT starts_with(folded, 'http')
)
SELECT folded AS term, tag AS guessed_tag, count(*) AS occurrences, count(DISTINCT id) AS posts,
    first(token ORDER BY spelled_so DESC, token) AS usual_form
FROM guesses GROUP BY folded, tag
"""

INDUCE_TAG_LEXICON = f"""
WITH {_LABELLED},
votes AS (SELECT folded AS term, true_tag, count(*) AS votes FROM labelled GROUP BY ALL)
SELECT term, first(true_tag ORDER BY votes DESC, true_tag) AS tag,
    sum(votes)::BIGINT AS occurrences, max(votes) / sum(votes) AS confidence
FROM votes GROUP BY term
"""

TAGGER_CONFUSION = f"""
WITH {_LABELLED},{TAGS},
cells AS (
    SELECT lang, true_tag, coalesce(tag, {guessed_tag("folded")}) AS predicted_tag,
        count(*) AS tokens
    FROM labelled LEFT JOIN tags ON term = folded GROUP BY ALL
)
SELECT *, tokens / sum(tokens) OVER (PARTITION BY lang, true_tag) AS share FROM cells
"""

SENTIMENT_CONFUSION = f"""
WITH texts AS (SELECT text_id AS id, text FROM rated_texts),{ANNOTATION}
SELECT coalesce(lang, 'unknown') AS lang, rating, sign(weight_sum)::INT AS predicted_rating,
    count(*) AS texts, count(*) FILTER (matches = 0) AS unmatched_texts
FROM rated_texts JOIN weighed ON id = text_id WHERE rating IS NOT NULL GROUP BY ALL
"""
