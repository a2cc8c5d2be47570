"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpora import get_executed_plan, uses_python_udf
from wordtide.llm import chat
from wordtide.scratch import create_literal_df

TYPED_TURN_SCHEMA = f"conv_id bigint, turn int, role string, parts array<{chat.PART_TYPE}>, text string, start int"
PLAIN_TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"


def create_typed_turns_df(spark, *turns):
    rows = [
        (1, turn, role, parts, "other", 9) for turn, (role, parts) in enumerate(turns)
    ]
    return create_literal_df(spark, reversed(rows), TYPED_TURN_SCHEMA)


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "See <image/>"},
        {"type": "image", "uri": "cat.png", "width": 900, "height": 448},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
    ]
    answer = [
        {"text": "A 😀"},
        {"type": "image"},
        None,
        {"type": "text", "text": "cat"},
    ]
    turns_df = create_typed_turns_df(
        spark, ("user", question), ("assistant", answer), (None, None)
    )
    (example,) = chat.format_conversations(turns_df).collect()
    assert example.formatted == (
        "<turn>user\nSee &lt;image/><image/><audio/><document/></turn>\n"
        "<turn>assistant\nA 😀<image/>cat</turn>\n<turn>\n</turn>\n"
    )
    attachments = [
        (a.kind, a.uri, a.turn_index, a.token_start, a.tokens)
        for a in example.attachments
    ]
    assert attachments == [
        ("image", "cat.png", 0, 7, 768),
        ("audio", "purr.wav", 0, 775, 51),
        ("document", "cats.pdf", 0, 826, 1536),
        ("image", None, 1, 2367, 256),
    ]
    assert example.n_tokens == 2627
    assert all(
        example.formatted.startswith(f"<{a.kind}/>", a.start)
        for a in example.attachments
    )
    assert [example.formatted[start:end] for start, end in example.loss_spans] == [
        "A 😀",
        "cat",
    ]


def test_custom_visitor_overrides_token_count_and_keeps_unknown_or_malformed_parts(
    spark,
):
    class FixedImageTokenVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return self.placeholder("image", part, F.lit(64))

    parts = [
        {"type": "image"},
        {"type": "video"},
        {"type": "audio", "seconds": float("nan")},
    ]
    example = chat.format_conversations(
        create_typed_turns_df(spark, ("user", parts)), FixedImageTokenVisitor()
    ).first()
    token_counts = [
        (attachment.kind, attachment.tokens) for attachment in example.attachments
    ]
    assert token_counts == [("image", 64), ("unknown", 1), ("audio", 25)]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(14)
    fragments = [
        "<turn>",
        "</turn>\n",
        "&",
        "amp;",
        "&lt;",
        "&#10;",
        "\n",
        "\\",
        "<",
        "😀",
        "a",
        "",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 5)))] * 5]
        )

    conversations = {
        conv_id: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in [None, *range(150)]
    }
    conversations[-1] = [("assistant", "<&" * 100_000)] + [("user", "same")] * 2000
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    examples_df = chat.format_conversations(
        chat.with_text_parts(create_literal_df(spark, rows, PLAIN_TURN_SCHEMA))
    )
    formatted = F.col("formatted")
    parsed_rows = examples_df.select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.masked_text(formatted, F.col("loss_spans")),
    ).collect()
    assert len(parsed_rows) == len(conversations)
    for conv_id, turns, loss_text in parsed_rows:
        expected = [(role or "", text or "") for role, text in conversations[conv_id]]
        assert turns == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_order_is_deterministic_with_ties_duplicates_and_null_turn_numbers(spark):
    rows = [
        (1, None, "a", "4"),
        (1, 0, "b", "3"),
        (1, 0, "a", "2"),
        *[(1, 0, "a", "1")] * 2,
    ]
    examples_df = chat.format_conversations(
        chat.with_text_parts(create_literal_df(spark, rows, PLAIN_TURN_SCHEMA))
    )
    assert examples_df.select(chat.parse_turns(F.col("formatted")).text).first()[
        0
    ] == list("11234")


def test_uses_one_shuffle_and_no_python_udf_and_handles_empty_input(spark):
    turns_df = create_typed_turns_df(spark, ("user", []), ("assistant", []))
    digests_df = chat.digest_examples(chat.format_conversations(turns_df))
    assert get_executed_plan(digests_df).count("Exchange") == 1 and not uses_python_udf(
        digests_df
    )
    assert "Exchange" not in get_executed_plan(chat.format_turns(turns_df))
    assert chat.format_conversations(create_typed_turns_df(spark)).isEmpty()


def test_segments_are_bounded_and_concatenate_to_full_conversations(spark, as_if_large):
    rng = random.Random(3)
    turn_counts = {None: 40, 1: 3000, 2: 1, 3: 25}
    rows = [
        (
            conv_id,
            turn // 2,
            rng.choice(["user", "assistant"]),
            "a < b " * rng.randrange(6),
        )
        for conv_id, turn_count in turn_counts.items()
        for turn in range(turn_count)
    ]
    turns_df = chat.with_text_parts(
        create_literal_df(spark, rows, PLAIN_TURN_SCHEMA).repartition(3)
    )
    loss_text = chat.masked_text(F.col("formatted"), F.col("loss_spans"))
    segments_df = chat.format_segments(turns_df, segment_tokens=100)
    assert not uses_python_udf(segments_df)
    segments = segments_df.withColumn("trained", loss_text).orderBy("segment").collect()
    assert max(segment.n_tokens for segment in segments) < 100 + 18
    for conversation in (
        chat.format_conversations(turns_df).withColumn("trained", loss_text).collect()
    ):
        conv_segments = [
            segment for segment in segments if segment.conv_id == conversation.conv_id
        ]
        assert [segment.segment for segment in conv_segments] == list(
            range(len(conv_segments))
        )
        assert (
            "".join(segment.formatted for segment in conv_segments)
            == conversation.formatted
        )
        assert (
            "".join(segment.trained for segment in conv_segments)
            == conversation.trained
        )
        assert (
            sum(segment.n_tokens for segment in conv_segments) == conversation.n_tokens
        )
    assert chat.format_segments(create_typed_turns_df(spark)).isEmpty()
