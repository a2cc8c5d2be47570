"""Conversations of typed content parts as training texts, with built-in expressions only.

A turn is written as ``<turn>ROLE``, a line break, its parts, ``</turn>`` and a line break. A text
part stands for itself, and an attachment becomes a placeholder such as ``<image/>``. Within roles
and texts ``&`` and ``<`` are escaped, so every ``<`` in the output is the template's own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.arrays import bind, collect_in_order, evaluate_once
from wordtide.scaling.joins import salted_join
from wordtide.scaling.ordering import running_sum, with_running_aggregates

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

TURN_START, TURN_END = "<turn>", "</turn>\n"
TRAINED_ROLE = "assistant"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_ESCAPES, ("\n", "&#10;"))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...] = _ESCAPES) -> Column:
    text = F.coalesce(text, F.lit(""))
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The original of an escaped role or text."""
    for plain, escaped in reversed(_ROLE_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _make_piece(
    kind: str, text: Column, tokens: Column, uri: Column | None = None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        F.length(text).alias("length"),
        tokens.cast("bigint").alias("tokens"),
        (F.lit(None) if uri is None else uri).cast("string").alias("uri"),
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


@dataclass(frozen=True)
class PartVisitor:
    """Turns each type of part into its piece of the output and the tokens that it expands to.

    Subclass it for a model that counts differently. An attachment whose size is missing or not
    positive counts as one tile, second or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on ``type``. A part without one is text, and one of a strange type is kept."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.placeholder("unknown", part, F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_piece(
            "text", _escape(part["text"]), self.text_tokens(part["text"])
        )

    def visit_image(self, part: Column) -> Column:
        across, down = (
            F.ceil(F.greatest(part[side], F.lit(1)) / self.tile_pixels)
            for side in ("width", "height")
        )
        return self.placeholder("image", part, across * down * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        is_known = (part["seconds"] > 0) & (part["seconds"] < 2**31)
        seconds = F.when(is_known, part["seconds"]).otherwise(1)
        return self.placeholder("audio", part, F.ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        pages = F.greatest(part["pages"], F.lit(1)).cast("bigint")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        return _make_piece(kind, F.lit(f"<{kind}/>"), tokens, part["uri"])

    def text_tokens(self, text: Column) -> Column:
        """An estimate that needs no vocabulary: one token per word and per other visible sign."""
        return F.regexp_count(
            F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+|\S")
        )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns of plain ``text`` the ``parts`` that ``format_turns`` reads."""
    part = F.struct(F.lit("text"), "text", *(F.lit(None) for _ in range(5))).cast(
        PART_TYPE
    )
    return turns.withColumn("parts", F.array(part))


def _add_piece_offsets(pieces: Column) -> Column:
    """Give each piece of a turn its ``start`` in code points and its ``token_start``."""

    def before(sizes: Column, index: Column) -> Column:
        return F.aggregate(
            F.slice(sizes, 1, index), F.lit(0).cast("bigint"), lambda a, b: a + b
        )

    def place(piece: Column, index: Column) -> Column:
        placed = piece.withField("start", before(pieces["length"], index))
        return placed.withField("token_start", before(pieces["tokens"], index))

    return F.transform(pieces, place)


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``parts`` by itself, with no shuffle.

    A turn gets its ``formatted`` text, its ``n_tokens`` with attachments expanded, its
    ``attachments`` in order, and the loss mask as ``loss_spans``: the code points of an assistant's
    texts. A null role, text or list of parts is empty, null parts are skipped, and other columns
    are ignored.
    """
    opening = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    parts = F.array_compact(F.coalesce("parts", F.array()))
    pieces = F.concat(
        F.array(_make_piece("marker", opening, visitor.text_tokens(F.col("role")) + 1)),
        F.transform(parts, lambda part: visitor.visit(part)),
        F.array(_make_piece("marker", F.lit(TURN_END), F.lit(1))),
    )
    attachments = F.transform(
        F.filter("pieces", lambda piece: ~piece.kind.isin("marker", "text")),
        lambda piece: piece.dropFields("text", "length"),
    )
    loss_spans = F.transform(
        F.filter(
            "pieces",
            lambda piece: (piece.kind == "text") & (F.col("role") == TRAINED_ROLE),
        ),
        lambda piece: _make_span(piece.start, piece.start + piece.length),
    )
    last = F.element_at("pieces", -1)
    return turns.withColumn(
        "pieces", evaluate_once(bind(pieces, _add_piece_offsets))
    ).select(
        *("conv_id", "turn", "role"),
        F.array_join("pieces.text", "").alias("formatted"),
        (last.token_start + last.tokens).alias("n_tokens"),
        attachments.alias("attachments"),
        loss_spans.alias("loss_spans"),
    )


def _turn_order() -> list[Column]:
    ties = ("role", "formatted", "attachments", "loss_spans", "n_tokens")
    return [F.asc_nulls_last("turn"), *map(F.col, ties)]


def _concat_turns(formatted: DataFrame, *keys: str) -> DataFrame:
    """One example per key, with all offsets counted from its start."""
    in_order = Window.partitionBy(*keys).orderBy(*_turn_order())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = formatted.withColumns(
        {
            "turn_index": F.row_number().over(in_order) - 1,
            "chars_before": F.coalesce(
                F.sum(F.length("formatted")).over(earlier), F.lit(0)
            ),
            "tokens_before": F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)),
        }
    )
    index = F.col("turn_index")
    chars = F.col("chars_before")

    def moved(attachment: Column) -> Column:
        return (
            attachment.withField("start", chars + attachment.start)
            .withField("token_start", F.col("tokens_before") + attachment.token_start)
            .withField("turn_index", index)
        )

    spans = F.transform(
        "loss_spans", lambda span: _make_span(chars + span.start, chars + span.end)
    )
    return placed.groupBy(*keys).agg(
        F.array_join(collect_in_order(F.col("formatted"), index), "").alias(
            "formatted"
        ),
        F.sum("n_tokens").alias("n_tokens"),
        F.flatten(collect_in_order(F.transform("attachments", moved), index)).alias(
            "attachments"
        ),
        F.flatten(collect_in_order(spans, index)).alias("loss_spans"),
    )


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Join the rows of ``format_turns`` into one example per ``conv_id``, with one shuffle.

    Turns are ordered by ``turn`` with nulls last, and ties by role and content. Repeated rows are
    turns of their own, and rows without a ``conv_id`` form one conversation. An example is a single
    value, so use ``format_segments`` if a conversation may be far beyond any context length.
    """
    return _concat_turns(format_turns(turns, visitor), "conv_id")


def format_segments(
    turns: DataFrame, segment_tokens: int = 8192, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Like ``format_conversations``, but with one example per ``conv_id`` and ``segment``.

    Segment n has the turns that start in the conversation's nth stretch of ``segment_tokens``
    tokens, counted from 0. No turn is cut, so a segment exceeds that size by its last turn at most,
    and a very long turn leaves a gap in the numbers. End to end, the segments are the whole
    conversation. A conversation is spread over as many tasks as its size calls for.
    """
    if segment_tokens < 1:
        raise ValueError("A segment holds at least one token")
    placed = with_running_aggregates(
        format_turns(turns, visitor),
        [F.col("conv_id"), *_turn_order()],
        reached=running_sum(F.col("n_tokens")),
    ).withColumns(
        # Inside a struct, a missing id joins like any other.
        {
            "offset": F.col("reached") - F.col("n_tokens"),
            "conversation": F.struct("conv_id"),
        }
    )
    origins = placed.groupBy("conversation").agg(F.min("offset").alias("origin"))
    placed = salted_join(
        placed, origins, "conversation", spread_by="offset", small=False
    )
    segment = F.call_function(
        "div", F.col("offset") - F.col("origin"), F.lit(segment_tokens)
    )
    return _concat_turns(placed.withColumn("segment", segment), "conv_id", "segment")


def parse_turns(formatted: Column) -> Column:
    """Read a formatted conversation back as an array of ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = unescape(role_and_text[0])
        text = unescape(role_and_text[1])
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and end to end.

    Finding a code point means scanning from the start, so the text is first cut into pages.
    """
    page = 1024

    def covered(pages: Column, span: Column) -> Column:
        first, last = ((span[bound] / page).cast("int") for bound in ("start", "end"))
        around = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
        return around.substr(span.start % page + 1, span.end - span.start)

    paged = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{page}}}+"), 0)
    pieces = bind(
        paged, lambda pages: F.transform(loss_spans, lambda span: covered(pages, span))
    )
    return unescape(F.array_join(pieces, ""))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Counts and digests read back from the examples, by which to compare them with the source."""
    examples = examples.withColumn("formatted", evaluate_once(F.col("formatted")))
    turns = parse_turns(F.col("formatted")).alias("turns")
    trained = masked_text(F.col("formatted"), F.col("loss_spans")).alias("trained")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return examples.select("conv_id", "formatted", turns, trained).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
