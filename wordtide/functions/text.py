"""Functions for splitting text into words, tokens, hashtags and emoticons.

*Words*, used by the word counts, are runs of ASCII letters and apostrophes. *Tokens*, used by the
annotators, are URLs, runs of letters in any script, or any other single visible character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.arrays import start_positions

WORD_CHARACTERS = "a-zA-Z'"
SPACE_CHARACTERS = r" \t\r\n"
NAME_CHARACTERS = r"\p{L}\p{M}\p{N}_"
UNSPACED_CHARACTERS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"

WORD_PATTERN = f"[{WORD_CHARACTERS}]+"
# The possessive "*+" matches the same text as "*" but avoids a stack frame per apostrophe.
TOKEN_PATTERN = rf"https?://[^{SPACE_CHARACTERS}]+|[{NAME_CHARACTERS}]+(?:'\p{{L}}+)*+|[^{SPACE_CHARACTERS}]"
HASHTAG_PATTERN = rf"(?:\A|[^{NAME_CHARACTERS}])#([{NAME_CHARACTERS}]+)"
# Matches ":)", ":(" and the symbol and emoji blocks, excluding the five skin tone modifiers.
EMOTICON_PATTERN = r":[()]|[\x{2600}-\x{27BF}\x{1F300}-\x{1F3FA}\x{1F400}-\x{1FAFF}]"


def words(text: Column) -> Column:
    """Extract the words in order, preserving case.

    Non-ASCII letters act as separators, and a lone apostrophe counts as a word.
    """
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def first_word(text: Column) -> Column:
    return F.regexp_extract(text, WORD_PATTERN, 0)


def last_word(text: Column) -> Column:
    return F.regexp_extract(
        text, rf"(?s)\A.*(?<![{WORD_CHARACTERS}])({WORD_PATTERN})", 1
    )


def is_blank(line: Column) -> Column:
    """Check that the line has no character above U+0020.

    Tabs and form feeds count as blank; a no-break space does not.
    """
    return line.rlike(r"\A[\x00-\x20]*+\z")


def tokens(text: Column) -> Column:
    """Extract the tokens verbatim and in order, dropping only spaces, tabs and line breaks."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def split_characters(text: Column) -> Column:
    """Split the text into an array with one string per code point."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units; characters above U+FFFF count as two."""
    pairs = F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))
    return F.length(text) + F.when(
        F.octet_length(text) > F.length(text) + 2, pairs
    ).otherwise(0)


def token_offsets(text: Column) -> Column:
    """Return the zero-based start offset of each of ``tokens(text)``, in UTF-16 code units."""
    # Each chunk is a token plus its trailing whitespace. Leading whitespace is a separate chunk.
    indent = rf"\A[{SPACE_CHARACTERS}]+"
    chunk = rf"{indent}|(?:{TOKEN_PATTERN})[{SPACE_CHARACTERS}]*"
    starts = start_positions(
        F.transform(F.regexp_extract_all(text, F.lit(chunk), 0), utf16_length)
    )
    return F.slice(
        starts, F.when(text.rlike(indent), 2).otherwise(1), F.octet_length(text)
    )


def hashtags(text: Column) -> Column:
    """Extract lower-cased hashtags without the "#". A mid-word "#", as in "x#y", is ignored."""
    candidate_text = F.when(text.contains("#"), text).otherwise("")
    return F.transform(
        F.regexp_extract_all(candidate_text, F.lit(HASHTAG_PATTERN), 1), F.lower
    )


def emoticons(text: Column) -> Column:
    """Extract every emoji, ":)" and ":(". Emoji ZWJ sequences are split into their components."""
    return F.regexp_extract_all(text, F.lit(EMOTICON_PATTERN), 0)
