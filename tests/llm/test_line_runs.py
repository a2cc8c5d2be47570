import os.path
import random
from collections import Counter

import pytest

from tests.comparison import assert_rows, assert_same_rows
from tests.llm.corpora import create_documents_df, make_documents
from wordtide.llm.line_runs import remove_repeated_lines
from wordtide.llm.storage import interim_tables
from wordtide.llm.suffix_array import build_suffix_array
from wordtide.scratch import create_literal_df


def non_blank_lines(text):
    trimmed = (line.strip(" \t\r\f\v") for line in (text or "").split("\n"))
    return [line for line in trimmed if line]


def brute_force(documents, min_lines, min_chars):
    seen_runs, kept_lines = set(), {}
    distinct_docs = sorted({row for row in documents if row[0] is not None})
    doc_freq = Counter(
        line for _, text in distinct_docs for line in set(non_blank_lines(text))
    )
    for doc_id, text in distinct_docs:
        lines, removed_indices = non_blank_lines(text), set()
        for i, line in enumerate(lines):
            is_removable_alone = len(line) >= min_chars or (
                len(line) >= 10 and doc_freq[line] > 1
            )
            for length in {min_lines, 1 if is_removable_alone else min_lines}:
                run = tuple(lines[i : i + length])
                if len(run) == length and run in seen_runs:
                    removed_indices.update(range(i, i + length))
                if len(run) == length:
                    seen_runs.add(run)
        kept_lines[doc_id] = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
    return [
        (doc_id, kept_lines.get(doc_id, non_blank_lines(text)))
        for doc_id, text in documents
    ]


def test_suffix_array_and_lcp_match_naive_sort(spark, as_if_large):
    rng = random.Random(5)
    sequences = [rng.choices([3, 5, 8], k=rng.randint(1, 16)) for _ in range(30)]
    sequences += [[5] * 16, [5] * 8, [3, 8] * 7, [3, 8] * 6 + [5], *sequences[:9]]
    sequences += [[*sequence[2:-1], 0] for sequence in sequences[:20]]
    symbols, suffixes = [], []
    for sequence in sequences:
        start = len(symbols)
        for offset, symbol in enumerate(sequence):
            symbols.append((start + offset, start, start + len(sequence), symbol))
            suffixes.append((sequence[offset:], start + offset))
    suffixes.sort()
    expected = [
        (position, rank, len(os.path.commonprefix([suffix, prev_suffix])))
        for rank, ((suffix, position), (prev_suffix, _)) in enumerate(
            zip(suffixes, [([], None), *suffixes]), 1
        )
    ]
    symbols_df = create_literal_df(
        spark, symbols, "position long, start long, end long, symbol long"
    )
    with interim_tables(spark) as store:
        assert_rows(build_suffix_array(symbols_df, store), expected)


@pytest.mark.parametrize("min_lines", [2, 3])
def test_line_deduplication_matches_brute_force(spark, min_lines):
    rng = random.Random(6)
    pool = [f"line {n}" + " long" * (n % 7 == 0) * 5 for n in range(40)] + ["", " \t"]
    texts = [rng.choices(pool, k=rng.randint(1, 10)) for _ in range(60)]
    texts += [
        [f"own {n}", *rng.choice(texts)[1:], f"end {n}", *pool[:3]] for n in range(30)
    ]
    texts += [
        ["echo"] * 7,
        ["tick", "tock"] * 4,
        [f"unique {n}" for n in range(20_000)] + pool[:4],
    ]
    documents = make_documents(
        rng.choice(["\n", "\r\n", "\n\n"]).join(lines) for lines in texts
    )
    documents += [*documents[:5], (None, documents[0][1])]
    result = remove_repeated_lines(
        create_documents_df(spark, documents), min_lines, min_chars=25
    ).collect()
    actual = [(row.doc_id, non_blank_lines(row.text)) for row in result]
    assert_same_rows(actual, brute_force(documents, min_lines, 25))


def test_reports_maximal_runs_and_preserves_layout_and_other_columns(spark):
    documents = [
        (1, "a\nb\nc"),
        (2, " x\n\na\n\nb\nc\n\ny\nb\n"),
        (3, "b\nc"),
        (4, ""),
        (5, None),
    ]
    documents_df = create_documents_df(spark, documents, "line", "removed_runs")
    assert_rows(
        remove_repeated_lines(documents_df, drop_emptied=True),
        [
            (1, "a\nb\nc", "line", []),
            (2, " x\n\n\ny\nb\n", "line", [{"start": 1, "end": 4}]),
        ]
        + [(4, "", "line", []), (5, None, "line", [])],
    )


def test_short_footer_between_unique_lines_is_kept_only_in_first_document(spark):
    # All pages are synthetic.
    def make_page(n, *footer):
        repeated_line = f"the refrain of page {n}"
        return "\n".join(
            [
                repeated_line,
                f"top {n}",
                *footer,
                f"body {n}",
                "}",
                f"end {n}",
                repeated_line,
            ]
        )

    footers = ["All rights reserved."] * 40 + ["Back to top"] * 2
    documents = [(n, make_page(n, footer)) for n, footer in enumerate(footers)]
    expected = [
        (n, text, []) if n in (0, 40) else (n, make_page(n), [{"start": 2, "end": 3}])
        for n, text in documents
    ]
    assert_rows(
        remove_repeated_lines(create_documents_df(spark, documents * 2)), expected * 2
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
