import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    uses_python_udf,
)
from wordtide.llm.decontamination import (
    canonicalise,
    find_contamination,
    flag_contamination,
)
from wordtide.scratch import create_literal_df

# All questions are synthetic.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {b} walks {y} {unit} to the lake. "
    "How much farther does {c} walk than {d}?"
)
ORIGINAL_VALUES = {
    "a": "Tom",
    "b": "Ann",
    "c": "Tom",
    "d": "Ann",
    "x": 12,
    "y": 5,
    "unit": "miles",
}
BENCHMARK_ITEMS = [
    *[(1, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES))] * 2,
    (2, "What is the capital of France?"),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (4, "太郎は毎朝5個のりんごを食べてから学校へ行きます"),
    *[(8, "why is the sky blue"), (9, "name a bird that cannot fly far")],
    (10, "Did Ben, Kim or Lou Park bake twenty-one pies?"),
    *[(5, "yes or no"), (6, ""), (7, None)],
]


def asked(**overrides):
    return f"Some words before. {QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | overrides)} And some after"


# Each case is a text and its expected (item_id, changed_slots) matches.
CASES = [
    (asked(), [(1, 0)]),
    (asked().upper(), [(1, 0)]),
    (asked().title(), [(1, 0)]),
    (asked().lower().replace(" ", " \n").replace(".", ";"), [(1, 0)]),
    (asked(x="1,250.5", y="seven"), [(1, 2)]),
    (asked(a="Éva", c="Éva", b="Raj", d="Raj", unit="km"), [(1, 3)]),
    (asked(a="Mary Lou", c="Mary Lou", b="Jean-Luc Roy", d="Jean-Luc\nRoy"), [(1, 2)]),
    (asked(a="Jo Lee", c="Jo Lee", b="Al Lee", d="Al Lee"), [(1, 2)]),
    (asked(x="two hundred and five", y="Twenty-one"), [(1, 2)]),
    (asked(x=3, y=2, a="Mary Lou", c="Eva Roy"), []),
    ("Morning Quiz\n" + QUESTION_TEMPLATE.format(**ORIGINAL_VALUES), [(1, 0)]),
    (
        "Morning Quiz\n"
        + QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"x": 3, "y": 2}),
        [(1, 2)],
    ),
    ("Did Ben Kim or Lou Park bake twenty one pies", [(10, 0)]),
    ("Did Eva, Raj or Sam bake 7 pies?", [(10, 4)]),
    ("Why Is The Sky Blue?", [(8, 0)]),
    ("Why is the Old Mill closed? Name A Film That Won Big Prizes.", []),
    ("filler " * 100_000 + asked(), [(1, 0)]),
    (asked()[:95], [(1, 0)]),
    (asked()[:65], []),
    (asked(x=3, y=2, c="Ann", d="Tom"), []),
    (asked(x=3, y=2, b="Tom", d="Tom"), []),
    (asked(x=3, y=2).replace("2 miles", "2 hours"), []),
    ("Tom walks to the market. Ann walks 5 miles. How much farther is the lake?", []),
    (f"Quiz: what is the capital of Peru? {asked()}", [(1, 0), (2, 1)]),
    (" ".join(map(str, range(20))), [(3, 0)]),
    (" ".join(map(str, range(0, 60, 3))), []),
    ("昔々、太郎は毎朝12個のりんごを食べてから学校へ行きます。", [(4, 1)]),
    ("Why is the sky blue?", [(8, 0)]),
    ("yes or no", []),
    *((text, []) for text in EDGE_CASE_TEXTS),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("large", [False, True])
def test_flags_only_copies_and_consistent_variants(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    documents = [(n, text) for n, (text, _) in enumerate(CASES)]
    documents += [documents[0], (0, "another text under the same id"), (None, asked())]
    flagged_df = flag_contamination(
        create_documents_df(spark, documents, "words", "matches"), benchmark(spark)
    )
    assert flagged_df.columns == ["doc_id", "text", "words", "matches", "contaminated"]
    actual = [
        (
            row.doc_id,
            row.contaminated,
            [(m.item_id, m.changed_slots) for m in row.matches],
        )
        for row in flagged_df.collect()
    ]
    expected = [(n, bool(matches), matches) for n, (_, matches) in enumerate(CASES)]
    assert_same_rows(
        actual, [*expected, expected[0], (0, False, []), (None, True, [(1, 0)])]
    )


def test_detects_copies_with_inserted_or_deleted_words(spark):
    words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
    question = (
        "On the long road {} carries a very heavy basket {}"
        "and in the town {} sells every ripe apple by noon"
    )
    contaminated_texts = [
        " ".join([*words[:pos], "really", *words[pos:]]) for pos in range(1, 20)
    ]
    contaminated_texts += [
        " ".join(words[:10] + words[11:]),
        question.format("Eva", "slowly ", "Eva"),
    ]
    clean_texts = [
        " ".join(words[:10] + ["filler"] * 50 + words[10:]),
        " ".join(words[:10] * 2),
    ]
    # Each half is consistent on its own, but they substitute different names for the same original.
    clean_texts.append(question.format("Eva", "slowly ", "Raj"))
    benchmark_df = benchmark(
        spark, [(1, " ".join(words)), (2, question.format("Tom", "", "Tom"))]
    )
    match_rows = find_contamination(
        create_documents_df(spark, list(enumerate(contaminated_texts + clean_texts))),
        benchmark_df,
    ).collect()
    matches = {
        row.doc_id: (row.matched_tokens, row.changed_slots) for row in match_rows
    }
    assert sorted(matches) == list(range(len(contaminated_texts)))
    assert [matches[9], matches[19], matches[20]] == [(20, 0), (19, 0), (21, 1)]


def test_detects_short_item_with_word_inserted_at_any_position(spark):
    letters = "abcdefghijklmnopqrst"
    items = {
        size: [f"word{letters[size]}{suffix}" for suffix in letters[:size]]
        for size in range(9, 20)
    }
    copies = [
        (100 * size + pos, " ".join([*words[:pos], "really", *words[pos:]]))
        for size, words in items.items()
        for pos in range(1, size)
    ]
    benchmark_df = benchmark(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    match_rows = find_contamination(
        create_documents_df(spark, copies), benchmark_df
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.item_id, row.matched_tokens) for row in match_rows],
        [(doc_id, doc_id // 100, doc_id // 100) for doc_id, _ in copies],
    )


def test_templates_have_typed_placeholders(spark):
    canonical_df = canonicalise(
        create_documents_df(spark, [(1, "If Zoë pays $3.50 for two kg, WHAT is left?")])
    )
    expected = "if <name> pays <unit> <number> for <number> <unit> what is left"
    assert canonical_df.first().template == expected.split()


def test_normalises_separators_in_names_and_numbers_to_one_space(spark):
    separators = [" ", "-", "\n", "  ", " - ", "\r\n\t", "\x0b\x0c"]
    texts = [f"so, Mary{sep}Lou ate{sep}ninety{sep}NINE tenths." for sep in separators]
    for row in canonicalise(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect():
        assert row.words == ["so", "mary lou", "ate", "ninety nine", "tenths"]
        assert row.template == ["so", "<name>", "ate", "<number>", "tenths"]


def test_window_hashes_are_not_recomputed_in_filters(spark):
    plan = get_executed_plan(
        find_contamination(create_documents_df(spark, [(1, asked())]), benchmark(spark))
    )
    hash_lines = [line for line in plan.splitlines() if "xxhash64(template" in line]
    assert hash_lines and not any("Filter" in line for line in hash_lines)


def test_handles_empty_tables(spark):
    assert flag_contamination(
        create_documents_df(spark, []), benchmark(spark)
    ).isEmpty()
    flagged_df = flag_contamination(
        create_documents_df(spark, [(1, asked())]), benchmark(spark, [])
    )
    assert flagged_df.first().contaminated is False


def test_uses_no_python_udf(spark):
    assert not uses_python_udf(
        find_contamination(create_documents_df(spark, [(1, asked())]), benchmark(spark))
    )
