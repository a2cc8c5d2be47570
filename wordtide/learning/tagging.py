"""Part-of-speech tagging and named entity recognition.

Each sentence has ``tokens``, an array of structs holding a ``token`` and, for training, its labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.learning.classifier import Classifier, RetrievalMetrics, clues
from wordtide.learning.context import explode_with_context, neighbour
from wordtide.operators.quality import compare_rows

CONTEXT_RADIUS = 3
OUTSIDE, BEGIN, INSIDE = "O", "B-", "I-"


def _shape(token: Column) -> Column:
    """Encode the first character as upper, lower, digit, katakana, other uncased letter or itself."""
    first_char = F.left(token, F.lit(1))
    return (
        F.when(first_char != F.lower(first_char), "A")
        .when(first_char != F.upper(first_char), "a")
        .when(first_char.between("0", "9"), "9")
        .when(first_char.rlike(r"\p{IsKatakana}"), "k")
        .when(first_char.rlike(r"\p{L}"), "x")
        .otherwise(first_char)
    )


def _word(offset: int) -> Column:
    return F.col(f"word_{offset + CONTEXT_RADIUS}")


def _word_suffix(offset: int, length: int) -> Column:
    return F.right(_word(offset), F.lit(length))


def _word_shapes(*offsets: int) -> Column:
    return F.concat(
        *(
            F.coalesce(f"shape_{offset + CONTEXT_RADIUS}", F.lit(" "))
            for offset in offsets
        )
    )


def _featurize_tokens(sentences: DataFrame, features: Column) -> DataFrame:
    """Return one row per non-null token, with its ``pos``, labels and features (``clues``)."""

    # Precompute these once per token, rather than once per context window that includes it.
    def add_word_and_shape(entry: Column) -> Column:
        token = entry["token"]
        return entry.withField("_word", F.lower(token)).withField(
            "_shape", _shape(token)
        )

    context_cols = {}
    for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1):
        entry = neighbour(offset)
        context_cols[f"word_{offset + CONTEXT_RADIUS}"] = entry["_word"]
        context_cols[f"shape_{offset + CONTEXT_RADIUS}"] = entry["_shape"]
    annotated_df = sentences.withColumn(
        "tokens", F.transform("tokens", add_word_and_shape)
    )
    return (
        explode_with_context(annotated_df, "tokens", **context_cols)
        .select("*", "element.*", features.alias("clues"))
        .drop("element", "_word", "_shape", *context_cols)
        .dropna(subset="token")
    )


def _tag_features() -> Column:
    """Build part-of-speech features. Suffixes and context let the model tag unseen words."""
    return clues(
        word=_word(0),
        shape=_word_shapes(0),
        shapes=_word_shapes(-1, 0, 1),
        **{f"ending{length}": _word_suffix(0, length) for length in (1, 2, 3, 4)},
        **{f"ending{length}_before": _word_suffix(-1, length) for length in (1, 3)},
        **{f"ending{length}_after": _word_suffix(1, length) for length in (1, 3)},
        two_before=_word_suffix(-2, 2),
        two_after=_word_suffix(2, 2),
    )


def _entity_features() -> Column:
    """Build entity features. Nearby words often signal the type: "... Trust", "Song of ..."."""
    return clues(
        **{f"word{offset}": _word(offset) for offset in (-2, -1, 0, 1, 2)},
        name=F.when(_word_shapes(0) == "A", _word(0)),
        name_before=F.when(_word_shapes(-1) == "A", _word(-1)),
        name_after=F.when(_word_shapes(1) == "A", _word(1)),
        shape=_word_shapes(0),
        shapes_before=_word_shapes(-2, -1, 0),
        shapes_around=_word_shapes(-1, 0, 1),
        shapes_after=_word_shapes(0, 1, 2),
        run_before=_word_shapes(-3, -2, -1, 0),
        run_after=_word_shapes(0, 1, 2, 3),
        pair_before=_word_shapes(-1, 0),
        pair_after=_word_shapes(0, 1),
        ending=_word_suffix(0, 3),
        ending_before=_word_suffix(-1, 2),
    )


def train_tagger(sentences: DataFrame) -> Classifier:
    """Train a part-of-speech tagger on the tokens that have a ``tag``."""
    examples = _featurize_tokens(sentences.select("tokens"), _tag_features())
    return Classifier.train(examples.withColumnRenamed("tag", "label"), penalty=1.0)


def predict_tags(sentences: DataFrame, tagger: Classifier) -> DataFrame:
    """Return one row per token with its ``pos`` and ``predicted_tag``, preserving other columns."""
    predictions = tagger.predict(_featurize_tokens(sentences, _tag_features()))
    return predictions.drop("probabilities").withColumnRenamed(
        "predicted", "predicted_tag"
    )


def train_entity_recogniser(sentences: DataFrame) -> Classifier:
    """Train on tokens whose ``entity`` is a valid BIO label: "O", "B-<type>" or "I-<type>"."""
    examples = _featurize_tokens(sentences.select("tokens"), _entity_features())
    valid_examples = examples.filter(
        F.col("entity").rlike(rf"\A({OUTSIDE}\z|{BEGIN}.|{INSIDE}.)")
    )
    return Classifier.train(
        valid_examples.withColumnRenamed("entity", "label"), penalty=0.3
    )


def predict_entities(sentences: DataFrame, recogniser: Classifier) -> DataFrame:
    """Return one row per token of each ``sentence_id``, with its ``pos`` and ``predicted_entity``.

    Span boundaries are first derived from the token probabilities. Each span then gets the type
    with the highest summed probability, so an "I-" label always continues a span of the same type.
    """
    scored = recogniser.predict(_featurize_tokens(sentences, _entity_features()))
    output_cols = [
        name for name in scored.columns if name not in ("probabilities", "predicted")
    ]
    entity_types = sorted(
        {label[len(BEGIN) :] for label in recogniser.labels if label != OUTSIDE}
    )
    if not entity_types:
        return scored.select(*output_cols, F.lit(OUTSIDE).alias("predicted_entity"))

    sentence_window = Window.partitionBy("sentence_id").orderBy("pos")
    p_begin, p_inside = (
        recogniser.probability(*(prefix + t for t in entity_types))
        for prefix in (BEGIN, INSIDE)
    )
    is_entity = F.col("named")
    follows_entity = (
        F.lag(F.when(is_entity, F.col("pos")))
        .over(sentence_window)
        .eqNullSafe(F.col("pos") - 1)
    )

    def score_type(entity_type: str) -> Column:
        score = F.sum(recogniser.probability(BEGIN + entity_type, INSIDE + entity_type))
        span_window = Window.partitionBy("sentence_id", "span")
        return F.struct(
            score.over(span_window).alias("support"), F.lit(entity_type).alias("type")
        )

    prefix = F.when(F.col("opens"), BEGIN).otherwise(INSIDE)
    label = F.concat(
        prefix, F.array_max(F.array(*map(score_type, entity_types)))["type"]
    )
    return (
        scored.withColumn("named", p_begin + p_inside > 0.5)
        .withColumn("opens", ~(is_entity & follows_entity & (p_inside > p_begin)))
        .withColumn("span", F.count_if("opens").over(sentence_window))
        .select(
            *output_cols,
            F.when(is_entity, label).otherwise(OUTSIDE).alias("predicted_entity"),
        )
    )


def _extract_spans(tokens: DataFrame, label_col: str) -> DataFrame:
    sentence_window = Window.partitionBy("sentence_id").orderBy("pos")
    entity_type = F.substr(label_col, F.lit(len(BEGIN) + 1))
    continues_span = F.col(label_col).startswith(INSIDE) & F.lag(entity_type).over(
        sentence_window
    ).eqNullSafe(entity_type)
    return (
        tokens.withColumn("opens", ~continues_span)
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("pos"))).over(sentence_window)
        )
        .groupBy("sentence_id", "start", entity_type.alias("type"))
        .agg(
            F.max("pos").alias("end"),
            F.bool_or(F.col(label_col).startswith(BEGIN)).alias("begun"),
        )
        .filter("begun")
    )


def evaluate_spans(
    tokens: DataFrame, label_col: str, prediction_col: str
) -> RetrievalMetrics:
    """Compute exact-match span metrics (start, end and type) over fully labelled sentences."""
    unlabelled_count = F.count_if(F.col(label_col).isNull()).over(
        Window.partitionBy("sentence_id")
    )
    tokens = tokens.withColumn("unlabelled", unlabelled_count).filter(
        F.col("unlabelled") == 0
    )
    expected = F.col("expected_count") > 0
    predicted = F.col("actual_count") > 0
    comparison = compare_rows(
        _extract_spans(tokens, label_col), _extract_spans(tokens, prediction_col)
    )
    return RetrievalMetrics(
        *comparison.agg(
            *map(F.count_if, (expected, predicted, expected & predicted))
        ).first()
    )
