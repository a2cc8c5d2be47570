"""Finding benchmark questions in documents, also where numbers, names and units were changed.

Both sides are reduced to templates: "Tom runs 5 km" becomes ``<name> runs <number> <unit>``.
Windows of the templates are joined by hash. The windows in which a document and an item agree at
the same offset form an alignment, which counts if it is long enough and its slots are consistent:
a value of the item is replaced by the same value throughout, and different names stay different.
Inserted and dropped words change the offset, so alignments at close offsets are also judged as one.
A slot may be filled by several words, as in "Mary Ann" or "two hundred and five". Case, punctuation
and white space don't matter. Everything is a built-in expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.arrays import evaluate_once
from wordtide.llm.findings import DOCUMENT_KEY, apply_findings, with_document_key
from wordtide.scaling.joins import fits_broadcast, hint_shuffle_join
from wordtide.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English numbers that are written as words.
ONES = "zero one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "dozen hundred thousand million billion".split()
NUMBER_WORDS = [*ONES, *TEENS, *TENS, *SCALES]

# Units of length, mass, volume, time and money that form their plural with an "s".
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee degree
""".split()

# Irregular forms, abbreviations and signs of units.
OTHER_UNITS = """
    inch inches foot feet penny pence yen percent mm cm m km ft yd mi mg g kg oz lb lbs ml l
    sec min hr hrs mph kph usd eur gbp $ € £ ¥ % °
""".split()

UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]

# English words that often open a sentence, and are no names for being capitalised.
SENTENCE_START_WORDS = """
    the an this that these those each every all some no he she it we you they his her its our your
    their there what which who whom whose when where why how if then and but or so as after before
    at by for from in of on to with is are was were do does did has have had can could will would
    find compute calculate solve let suppose given
""".split()

MAX_NAME_WORDS = 3

# A run of white space and hyphens that is not a single space already.
_NON_SINGLE_SPACE_PATTERN = r"[\t-\r -](?:[\t-\r -]++|(?<! ))"

MATCHES_TYPE = (
    "array<struct<item_id:bigint,matched_tokens:int,item_tokens:int,changed_slots:int>>"
)


@dataclass(frozen=True)
class MatchRule:
    """When a document counts as holding a benchmark item.

    Windows of ``window`` tokens must cover ``min_tokens`` of the item, or all of a shorter one.
    Items of fewer than ``min_item_tokens`` are ordinary phrases and identify nothing. In both
    bounds a slot counts for as many tokens as it has words in the item. A copy may be interrupted
    by up to ``max_gap`` inserted or dropped tokens at a time.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    max_gap: int = 4


def _token_pattern() -> str:
    """A number, a full name, a run of letters, or alone a kana, an ideograph or a unit's sign.

    A longer run of capitalised words than a name has is a title, and its words stay apart. The
    token is the first group. Taking the gap before it along saves a failed attempt per word.
    """
    unspaced = r"\x{3040}-\x{9FFF}"
    letter = rf"[\p{{L}}\p{{M}}&&[^{unspaced}]]"

    def one_of(*words: str) -> str:
        return f"(?i:{'|'.join(map(re.escape, words))})(?!{letter})"

    below_100 = f"(?:{one_of(*TENS)}(?: {one_of(*ONES)})?|{one_of(*ONES, *TEENS)})"
    # Few words begin like a number, and the rest need not be compared with each of them.
    beginning = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
    )
    scaled = f"(?: {one_of(*SCALES)}(?:(?i: and)? {below_100})?){{0,8}}"
    spelled = f"(?=(?i:{beginning})){below_100}{scaled}"
    digits = r"\p{N}++(?:[.,]\p{N}++){0,8}"

    no_name = one_of(*SENTENCE_START_WORDS, *NUMBER_WORDS, *UNITS)
    capitalised = rf"(?!{no_name})\p{{Lu}}\p{{Ll}}{{1,30}}(?!{letter})"
    # The first test is cheap, and spares nearly all words the others.
    full_name = (
        r"(?=\p{Lu}\p{Ll}++ \p{Lu})"
        f"(?<!{capitalised} ){capitalised}(?: {capitalised}){{1,{MAX_NAME_WORDS - 1}}}"
        f"(?! {capitalised})"
    )
    # The commonest kind of word comes early, as a range is tested faster than a Unicode category.
    words = f"{spelled}|[a-z]++(?=[ .,])|{full_name}|{letter}+"
    return rf"[ .,]{{0,2}}+({words}|{digits}|[{unspaced}\p{{Sc}}%°])"


def _to_template_token(written: Column, word: Column) -> Column:
    first = F.substring_index(word, " ", 1)
    is_ordinary = (written == word) & (word >= ":") & ~first.isin(*NUMBER_WORDS, *UNITS)
    is_name = (
        (written != word)
        & written.rlike(r"^\p{Lu}\p{Ll}")
        & ~word.isin(SENTENCE_START_WORDS)
    )
    return (
        F.when(is_ordinary, word)
        .when((word >= "0") & (word < ":") | first.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(word)
    )


def canonicalise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its lower-cased tokens, ``words``, and the ``template`` beside them."""
    single_spaced = F.regexp_replace(
        F.coalesce("text", F.lit("")), _NON_SINGLE_SPACE_PATTERN, " "
    )
    tokens = F.regexp_extract_all(single_spaced, F.lit(_token_pattern()), 1)
    return (
        texts.withColumn("text", evaluate_once(tokens))
        .withColumn(
            "words", evaluate_once(F.transform("text", lambda token: F.lower(token)))
        )
        .withColumn(
            "template", evaluate_once(F.zip_with("text", "words", _to_template_token))
        )
        .drop("text")
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _window_key(width: int) -> Column:
    """The hash of the window at ``start``. One that is nearly all slots keeps its values.

    As a template, any row of numbers or list of names would match every other.
    """
    template = [F.get("template", F.col("start") + offset) for offset in range(width)]
    slots = [_is_placeholder(token).cast("int") for token in template]
    # Without a slot in the first quarter, as in most windows, the others need not be counted.
    nearly_all = (sum(slots[: math.ceil(width / 4)]) > 0) & (4 * sum(slots) > 3 * width)
    words = F.slice("words", F.col("start") + 1, width)
    return F.when(nearly_all, F.xxhash64(words)).otherwise(F.xxhash64(*template))


def _explode_windows(
    templates: DataFrame, widths: list[int], rule: MatchRule
) -> DataFrame:
    """One row per window of a row's ``width``: its ``start`` and ``key``.

    ``words`` and ``template`` are cut to the window's surroundings, from ``lead`` tokens before it.
    """
    last = F.size("words") - F.col("width")
    starts = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    keys = (F.when(F.col("width") == width, _window_key(width)) for width in widths)
    reach = rule.window + rule.max_gap
    lead = F.least("start", F.lit(reach))
    first = F.col("start") - lead + 1
    length = lead + F.col("width") + reach
    cut = {name: F.slice(name, first, length) for name in ("words", "template")}
    # If the key could be null, a join would compute it a second time just to rule that out.
    key = F.coalesce(*keys, F.lit(0))
    return templates.withColumn("start", starts).withColumns(
        {"key": key, "lead": lead, **cut}
    )


def _benchmark_windows(
    benchmark: DataFrame, rule: MatchRule
) -> tuple[DataFrame, list[int]]:
    """The benchmark's windows, and their widths: that of the rule and those of shorter items.

    A copy that is all in one case shows no names, one in title case shows nothing else, and without
    punctuation names run together. So each item is listed in those forms too. An item that one
    inserted word could leave without a whole window also gets windows of ``min_item_tokens``.
    """
    forms = {
        "original": F.col("text"),
        "lower": F.lower("text"),
        "title": F.initcap("text"),
        "unpunctuated": F.regexp_replace("text", r"(?<=\p{L})[\p{P}&&[^%]]+", " "),
    }
    by_name = F.map_from_arrays(F.lit(list(forms)), F.array(*forms.values()))
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.xxhash64("text").alias("item"),
        F.explode(by_name).alias("form", "text"),
    ).filter((F.col("form") == "original") | (F.xxhash64("text") != F.col("item")))
    size = F.size("words")
    narrow = F.when(
        size.between(rule.min_item_tokens, 2 * rule.window - 2), rule.min_item_tokens
    )
    own_widths = F.array_compact(F.array(F.least(size, F.lit(rule.window)), narrow))
    items = materialize(
        canonicalise(items.distinct())
        .withColumn(
            "item_tokens", F.regexp_count(F.array_join("words", " "), F.lit("[^ ]+"))
        )
        .filter(F.col("item_tokens") >= rule.min_item_tokens)
        .withColumn("width", F.explode(F.array_distinct(own_widths)))
    )
    widths = sorted(
        {rule.window, *(row[0] for row in items.select("width").distinct().collect())}
    )
    renamed = {name: f"item_{name}" for name in ("start", "lead", "words", "template")}
    return (
        _explode_windows(items, widths, rule).drop("width").withColumnsRenamed(renamed),
        widths,
    )


def _matching_segments(hits: DataFrame, rule: MatchRule) -> DataFrame:
    """Each hit's window, and the ends of the item that the document has a small gap away from it.

    An end may be shorter than a window, so that the join can't find it.
    """
    side, offset, length, gap, width = map(
        F.col, ("side", "offset", "length", "gap", "width")
    )

    def cut(name: str, first: Column) -> Column:
        return F.when((first >= 0) & (length > 0), F.slice(name, first + 1, length))

    piece = {}
    for name in ("words", "template"):
        piece[name] = cut(name, F.col("lead") + offset + side * gap)
        piece[f"item_{name}"] = cut(f"item_{name}", F.col("item_lead") + offset)
    same_template = F.coalesce(
        piece["template"] == piece["item_template"], F.lit(False)
    )
    # As in a window's key, a row of numbers or a list of names has to keep its values.
    slots = F.regexp_count(F.array_join("item_template", ""), F.lit("<"))
    telling = (4 * slots <= 3 * F.size("item_template")) | (
        piece["words"] == piece["item_words"]
    )

    before = F.col("item_lead")
    after = F.size("item_words") - before - width
    sides = [(-1, -before, before), (0, F.lit(0), width), (1, width, after)]
    spans = [
        F.struct(F.lit(sign).alias("side"), at.alias("offset"), size.alias("length"))
        for sign, at, size in sides
    ]
    gaps = F.sequence(-side * rule.max_gap, side * rule.max_gap)
    dropped = F.greatest(-gap, F.lit(0))
    starts = {
        "start": F.col("start") + offset + side * gap,
        "item_start": F.col("item_start") + offset,
    }
    return (
        hits.select("*", F.inline(F.array(*spans)), F.lit(0).alias("gap"))
        .filter((side == 0) | (length > 0) & ~same_template)
        .withColumn("gap", F.explode(gaps))
        .withColumn("offset", F.when(side > 0, offset + dropped).otherwise(offset))
        .withColumn("length", length - dropped)
        .filter((side == 0) | same_template & telling)
        .withColumns(starts | piece)
    )


def _distinct_count(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _normalise_slot_values(slot: Column) -> Column:
    """A slot with its names cut to their last words, as a heading may have run into a name."""
    cut = slot
    for side in ("item_words", "words"):
        cut = cut.withField(side, F.substring_index(slot[side], " ", -1))
    return F.when(slot["template"] == NAME, cut).otherwise(slot)


def _word_positions(token: Column, offset: Column) -> Column:
    """Where each word of a window's token is in the item."""
    place = F.col("item_start") + offset
    return F.transform(F.split(token, " "), lambda _, within: F.array(place, within))


def _build_alignments(pieces: DataFrame, rule: MatchRule) -> DataFrame:
    """What the pieces cover at each shift, and together in each chain of close shifts.

    The single shifts are kept, so that an inconsistent neighbour can't hide a copy.
    """
    tokens = F.arrays_zip("template", "item_words", "words")
    covered = F.flatten(F.transform("item_words", _word_positions))
    contents = {
        "covered": covered,
        "unchanged": F.when(F.col("words") == F.col("item_words"), covered),
        "slots": F.filter(tokens, lambda token: _is_placeholder(token["template"])),
    }
    united = [
        F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
        for name in contents
    ]
    pair = [*DOCUMENT_KEY, "item_id", "item", "form", "item_tokens", "width"]
    by_shift = Window.partitionBy(*pair).orderBy("shift")
    return (
        pieces.withColumns(contents)
        .groupBy(*pair, (F.col("start") - F.col("item_start")).alias("shift"))
        .agg(*united)
        .withColumn(
            "apart", F.col("shift") - F.lag("shift").over(by_shift) > rule.max_gap
        )
        .withColumn("chain", F.count_if("apart").over(by_shift))
        # A null shift stands for the whole chain.
        .withColumn("shift", F.explode(F.array("shift", F.lit(None))))
        .groupBy(*pair, "chain", "shift")
        .agg(*united)
        .withColumns(
            {
                "matched_tokens": F.size("covered"),
                "verbatim_tokens": F.size("unchanged"),
            }
        )
    )


def _filter_alignments(hits: DataFrame, rule: MatchRule) -> DataFrame:
    """The alignments that count."""
    alignments = _build_alignments(_matching_segments(hits, rule), rule)
    names = F.filter("slots", lambda slot: slot["template"] == NAME)
    cores = F.transform("slots", _normalise_slot_values)
    replacements = F.arrays_zip(F.col("slots.item_words"), cores["words"])
    changed = F.array_distinct(
        F.filter(cores, lambda slot: slot["words"] != slot["item_words"])
    )
    consistent = (
        (_distinct_count(F.col("slots.item_words")) == _distinct_count(replacements))
        & (_distinct_count(names["words"]) == F.size(names))
        & (F.col("width") >= rule.min_item_tokens)
        # In title case ordinary words look like names, and other words make another question.
        & ((F.col("form") != "title") | ~F.array_contains(changed["template"], NAME))
    )
    needed = F.least("item_tokens", F.lit(rule.min_tokens))
    return alignments.filter(
        (F.col("verbatim_tokens") >= needed)
        | (F.col("matched_tokens") >= needed) & consistent
    ).withColumn("changed_slots", F.size(changed))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """One row per document and ``item_id`` of the benchmark that it holds.

    Beside ``doc_id`` and ``text_hash`` there are the ``matched_tokens`` of the best alignment, the
    item's length, ``item_tokens``, and ``changed_slots``, which is 0 for a verbatim copy. If the
    benchmark's windows are measured to be small, only the windows that match are shuffled.
    """
    if not 1 <= rule.min_item_tokens <= rule.window:
        raise ValueError("min_item_tokens must be from 1 to the window's width")
    if rule.max_gap < 0:
        raise ValueError("max_gap can't be negative")
    items, widths = _benchmark_windows(benchmark, rule)
    templates = canonicalise(with_document_key(documents, nameless=True))
    windows = _explode_windows(
        templates.withColumn("width", F.explode(F.lit(widths))), widths, rule
    )
    if fits_broadcast(items):
        hits = windows.join(F.broadcast(items), "key")
    else:
        keys = items.select("key").distinct()
        if fits_broadcast(keys):
            windows = windows.join(F.broadcast(keys), "key", "left_semi")
        hits = windows.join(hint_shuffle_join(items), "key")
    best = F.max(
        F.struct(
            "matched_tokens", (-F.col("changed_slots")).alias("kept"), "item_tokens"
        )
    )
    return (
        _filter_alignments(hits, rule)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(
            best["matched_tokens"].alias("matched_tokens"),
            best["item_tokens"].alias("item_tokens"),
            (-best["kept"]).alias("changed_slots"),
        )
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add to every row whether it is ``contaminated``, and its ``matches`` in order of item.

    They replace columns of those names. Null and empty texts match nothing on either side, an
    empty benchmark flags nothing, and repeated items count once. Rows without a ``doc_id`` are
    examined like any others; rows that are equal in id and text fare alike.
    """
    match = F.struct("item_id", "matched_tokens", "item_tokens", "changed_slots")
    found = find_contamination(documents, benchmark, rule).groupBy(*DOCUMENT_KEY)
    found = materialize(found.agg(F.sort_array(F.collect_list(match)).alias("matches")))

    def flag(rows: DataFrame, finding: Column) -> DataFrame:
        matches = F.coalesce(finding["matches"], F.array().cast(MATCHES_TYPE))
        return rows.withColumns(
            {"contaminated": finding.isNotNull(), "matches": matches}
        )

    return apply_findings(documents, found, flag)
