"""Part-of-speech rules: fallback tags for out-of-vocabulary tokens, and trend term filters."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NOUN = "NOUN"
ADJ = "ADJ"
NUM = "NUM"
PUNCT = "PUNCT"

SUFFIXES_BY_TAG = {
    "ADV": ("ly",),
    "VERB": ("ing", "ed"),
    ADJ: ("ble", "ful", "ous", "ive", "less"),
}

# Noise tokens excluded from nouns: the bare "#" of a hashtag, and anything with a URL prefix.
HASH_SIGN = "#"
LINK_PREFIX = "http"


def guess_tag(folded: Column) -> Column:
    """Infer the tag of a lower-cased out-of-vocabulary token by character class, then suffix."""
    expr = F.when(folded.rlike(r"\A[0-9]++\z"), NUM).when(
        ~folded.rlike(r"[\p{L}\p{N}]"), PUNCT
    )
    for tag, suffixes in SUFFIXES_BY_TAG.items():
        expr = expr.when(reduce(operator.or_, map(folded.endswith, suffixes)), tag)
    return expr.otherwise(NOUN)


def is_noun(tag: Column, token: Column) -> Column:
    """Match nouns, excluding noise tokens. Case-sensitive: "httpd" is noise but "HTTPD" is not."""
    return (tag == NOUN) & (token != HASH_SIGN) & ~token.startswith(LINK_PREFIX)


def is_trend_term(tag: Column, token: Column) -> Column:
    """Match the tokens counted in trends: all adjectives, and nouns other than noise tokens."""
    return (tag == ADJ) | is_noun(tag, token)
