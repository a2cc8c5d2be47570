import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from wordtide.functions import arrays, clock, tags, text
from wordtide.scratch import create_literal_df


@pytest.fixture
def evaluate(spark):
    def apply(function, values, type_name="string"):
        df = create_literal_df(spark, zip(values), f"x {type_name}")
        return [value for (value,) in collect_rows(df.select(function(F.col("x"))))]

    return apply


def check(evaluate, function, cases, type_name="string"):
    assert dict(zip(cases, evaluate(function, list(cases), type_name))) == cases


def test_words_are_ascii_letters_and_apostrophes(evaluate):
    cases = {
        " some  input  words ": ["some", "input", "words"],
        " ": [],
        "King king KING": ["King", "king", "KING"],
        "'Tis o'er '": ["'Tis", "o'er", "'"],
        "café a1b x-y": ["caf", "a", "b", "x", "y"],
        None: None,
    }
    check(evaluate, text.words, cases)
    check(
        evaluate, text.last_word, {"one two's.": "two's", "one": "one", "a\nb é": "b"}
    )


def test_is_blank_allows_only_ascii_spaces_and_control_characters(evaluate):
    cases = {"": True, " ": True, "\t\x0c\x00": True, "\u00a0": False, " a ": False}
    check(evaluate, text.is_blank, cases)


def test_tokens_preserve_urls_and_split_symbols(evaluate):
    cases = {
        "#tag http://x.test/a, ok": ["#", "tag", "http://x.test/a,", "ok"],
        "rock'n'roll 'tis 4'4": ["rock'n'roll", "'", "tis", "4", "'", "4"],
        "東京へ\u00a0🔺🔺": ["東京へ", "\u00a0", "🔺", "🔺"],
    }
    check(evaluate, text.tokens, cases)


def test_token_offsets_count_utf16_code_units(evaluate):
    cases = {
        " a 🔺  café!": [1, 3, 7, 11],
        "a": [0],
        "": [],
        " \n": [],
        "𝐀𝐁\r\nb ": [0, 6],
    }
    check(evaluate, text.token_offsets, cases)


def test_token_offsets_handle_null_blank_and_indented_text(evaluate):
    cases = {
        None: None,
        "\t": [],
        "\r\n\t a": [4],
        "\u00a0a": [0, 1],
        "\n!!!!!": [1, 2, 3, 4, 5],
    }
    check(evaluate, text.token_offsets, cases)


def test_token_offsets_avoid_stack_overflow_and_quadratic_time_on_long_text(evaluate):
    texts = ["a'" * 100_000 + "a", "a" + " " * 300_000, "ab " * 100_000]
    last_offsets = evaluate(lambda x: F.element_at(text.token_offsets(x), -1), texts)
    assert last_offsets == [0, 0, 299_997]


def test_hashtags_require_word_boundary_before_hash_sign(evaluate):
    cases = {
        "#Tag #a#b ##c": ["tag", "a", "c"],
        "x#y 𝐀#no # _#no": [],
        "🔺#été_1!": ["été_1"],
    }
    check(evaluate, text.hashtags, cases)


def test_emoticons_exclude_skin_tones_and_zero_width_joiners(evaluate):
    check(
        evaluate,
        text.emoticons,
        {"a:):(👍🏽👩\u200d🔧;)": [":)", ":(", "👍", "👩", "🔧"]},
    )


def test_guess_tag_uses_character_classes_and_suffixes(evaluate):
    cases = {
        "42": "NUM",
        "４２": "NOUN",
        "_": "PUNCT",
        "": "PUNCT",
        "ly": "ADV",
        "red": "VERB",
    }
    check(
        evaluate,
        tags.guess_tag,
        cases | {"useless": "ADJ", "42\n": "NOUN", "tea": "NOUN"},
    )


def test_start_positions_are_exclusive_prefix_sums(evaluate):
    lists = [
        random.Random(size).choices(range(1, 9), k=size) for size in (0, 1, 2, 500)
    ]
    expected = [[0, *accumulate(lengths)][:-1] for lengths in lists]
    assert evaluate(arrays.start_positions, lists, "array<int>") == expected


def test_start_positions_handle_any_array_size(evaluate):
    sizes = [*range(70), 255, 256, 257, 1023, 1024, 1025]
    lists = [random.Random(size).choices(range(1, 9), k=size) for size in sizes]
    expected = [[0, *accumulate(lengths)][:-1] for lengths in lists]
    assert evaluate(arrays.start_positions, [*lists, None], "array<int>") == [
        *expected,
        None,
    ]


def test_start_positions_do_not_materialize_every_position(evaluate):
    """The first length exceeds the maximum array size, so expanding it would fail."""
    lengths = [2**31 - 10, 1, 2, 3, 1]
    expected = [0, *accumulate(lengths)][:-1]
    assert evaluate(arrays.start_positions, [lengths], "array<int>") == [expected]


def test_partition_point_finds_boundary_at_any_index(evaluate):
    lists = [[0] * zeros + [1] * ones for zeros in range(10) for ones in range(10)]
    counts = evaluate(
        lambda x: arrays.partition_point(x, lambda v: v < 1), lists, "array<int>"
    )
    assert counts == [values.count(0) for values in lists]


def test_tally_counts_each_value(evaluate):
    lists = [[], ["a"], list("mississippi")]
    expected = [
        [{"value": v, "count": n} for v, n in sorted(Counter(x).items())] for x in lists
    ]
    assert evaluate(arrays.tally, lists, "array<string>") == expected


def test_windows_are_half_open_and_epoch_aligned(evaluate):
    cases = {
        datetime(1970, 1, 1, 0, 6, 59, 999999): datetime(1970, 1, 1),
        datetime(1970, 1, 1, 0, 7): datetime(1970, 1, 1, 0, 7),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 53),
    }
    check(
        evaluate, lambda x: clock.window_start(x, 7 * clock.MINUTE), cases, "timestamp"
    )
    with pytest.raises(ValueError, match="longer than zero"):
        clock.window_start(F.col("x"), timedelta(0))


def test_local_time_can_fall_in_session_time_zone_dst_gap(evaluate):
    cases = {
        datetime(2024, 3, 9, 17, 30): datetime(2024, 3, 10, 2),
        datetime(2024, 1, 1, 14, 59, 59): datetime(2024, 1, 1, 23),
    }
    hour = clock.period_start(clock.to_local_time(F.col("x")), clock.HOUR)
    check(evaluate, lambda _: hour, cases, "timestamp")


def test_parse_created_at_ignores_weekday_and_applies_utc_offset(evaluate):
    cases = {
        "Mon Jun 01 00:30:00 +0900 2024": datetime(2024, 5, 31, 15, 30),
        "Fri Feb 30 14:57:54 +0000 2024": None,
        "Fri May 31 14:57": None,
        "": None,
    }
    check(evaluate, clock.parse_created_at, cases)


def test_from_time_attribute_accepts_only_digits(evaluate):
    cases = {
        "1000": datetime(1970, 1, 1, 0, 0, 1),
        "-1": None,
        "1\n": None,
        "1" * 14: None,
    }
    check(evaluate, clock.from_time_attribute, cases)


def test_synthetic_times_are_deterministic_and_within_range(evaluate):
    def synthetic_time(key):
        return clock.synthetic_time_before(F.timestamp_seconds(F.lit(7200)), key)

    keys = [f"line {number}" for number in range(200)]
    times = evaluate(synthetic_time, keys)
    assert times == evaluate(synthetic_time, keys)
    assert all(datetime(1970, 1, 1) < time <= datetime(1970, 1, 1, 2) for time in times)
    assert len({(time.hour, time.minute // 10) for time in times}) == 12
