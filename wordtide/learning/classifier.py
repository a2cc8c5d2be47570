"""Shared classifier for tagging, word segmentation, entity recognition and sentiment."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.arrays import evaluate_once
from wordtide.scratch import create_literal_df, materialize

# Features are hashed into buckets. Beyond the model's capacity they collide; none are dropped.
MAX_MODEL_WEIGHTS = 2**20
HASH_BUCKETS_PER_FEATURE = 4
MAX_LABELS = 256

HOLDOUT_MODULUS = 5

_LABELS_SCHEMA = "labels array<string>"


def is_held_out(id_col: str) -> Column:
    """Match the rows held out from training for evaluation: every fifth id."""
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def clues(**features: Column) -> Column:
    """Build an array of features such as ``ending=ing``. A null value is a distinct feature."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> float | None:
    """Return the accuracy over rows with a non-null label, or None if there are none."""
    is_correct = F.col(prediction_col).eqNullSafe(F.col(label_col)).cast("double")
    return df.dropna(subset=label_col).agg(F.avg(is_correct)).first()[0]


@dataclass(frozen=True)
class RetrievalMetrics:
    """Precision, recall and F1.

    ``wanted`` counts actual positives, ``reported`` predicted positives, ``right`` true positives.
    """

    wanted: int
    reported: int
    right: int

    @property
    def precision(self) -> float:
        return self.right / max(self.reported, 1)

    @property
    def recall(self) -> float:
        return self.right / max(self.wanted, 1)

    @property
    def f1(self) -> float:
        return 2 * self.right / max(self.wanted + self.reported, 1)

    def __str__(self) -> str:
        return f"precision {self.precision:.3f}, recall {self.recall:.3f}, F1 {self.f1:.3f}"


@dataclass(frozen=True)
class Classifier:
    """Multinomial logistic regression that predicts ``label`` from string features in ``clues``.

    With fewer than two labels there is nothing to fit, and ``model`` is None.
    """

    labels: list[str]
    model: PipelineModel | None

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        *,
        penalty: float,
        iterations: int = 20,
        max_weights: int = MAX_MODEL_WEIGHTS,
    ) -> Classifier:
        """Fit a classifier on the labelled examples.

        ``penalty`` is the L2 regularisation strength relative to the summed loss. ``max_weights``
        caps the model size regardless of the number of distinct features.
        """
        labelled = examples.select("clues", "label").dropna(subset="label")
        labelled = materialize(labelled.hint("rebalance"))
        label_counts = dict(labelled.groupBy("label").count().take(MAX_LABELS + 1))
        if len(label_counts) > MAX_LABELS:
            raise ValueError(
                f"The examples have more than {MAX_LABELS} different labels"
            )
        labels = sorted(label_counts)
        if len(labels) < 2:
            return cls(labels, None)

        cardinality = labelled.select(F.explode("clues")).agg(
            F.approx_count_distinct("col")
        )
        buckets = max(
            min(
                HASH_BUCKETS_PER_FEATURE * cardinality.first()[0],
                max_weights // len(labels),
            ),
            1,
        )
        hashing = HashingTF(
            inputCol="clues", outputCol="_vector", numFeatures=buckets, binary=True
        )
        regression = LogisticRegression(
            featuresCol="_vector",
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="",
            family="multinomial",
            standardization=False,
            regParam=penalty / sum(label_counts.values()),
            maxIter=iterations,
        )
        label_index = F.array_position(F.lit(labels), F.col("label")) - 1
        lr_model = regression.fit(
            hashing.transform(labelled.withColumn("label", label_index))
        )
        return cls(labels, PipelineModel([hashing, lr_model]))

    @cached_property
    def _score(self) -> Callable[[Column], Column]:
        """UDF from hashed feature indices to class probabilities that reads only those weights.

        The fitted model's ``transform`` scans all weights for every row when they are stored
        sparsely, so prediction would get slower as the training data grows.
        """
        lr_model = self.model.stages[-1]
        weights = SparkSession.active().sparkContext.broadcast(
            lr_model.coefficientMatrix.toArray()
        )
        intercepts = lr_model.interceptVector.toArray()

        # Nested so that it is pickled by value and executors do not need this package installed.
        def softmax(feature_indices: pa.Array) -> pa.Array:
            row_indices = pc.list_parent_indices(feature_indices).to_numpy()
            active_weights = weights.value[
                :, pc.list_flatten(feature_indices).to_numpy()
            ]
            sums = [
                np.bincount(row_indices, w, len(feature_indices))
                for w in active_weights
            ]
            logits = np.stack(sums, axis=1) + intercepts
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
            offsets = np.arange(
                0, probabilities.size + 1, len(intercepts), dtype=np.int32
            )
            return pa.ListArray.from_arrays(offsets, probabilities.ravel())

        return F.arrow_udf(softmax, "array<double>")

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``clues`` with ``probabilities`` (ordered as ``labels``) and ``predicted``."""
        if self.model is None:
            scored = df.withColumn(
                "probabilities", F.array_repeat(F.lit(1.0), len(self.labels))
            )
        else:
            hashed = self.model.stages[0].transform(df)
            # Evaluate the indices first, so rows buffered for the UDF don't carry the columns that
            # the features were derived from.
            indexed = hashed.withColumn(
                "_slots", evaluate_once(F.unwrap_udt("_vector")["indices"])
            )
            scored = indexed.withColumn(
                "probabilities", evaluate_once(self._score(F.col("_slots")))
            )
        argmax = (
            F.array_position("probabilities", F.array_max("probabilities")).cast("int")
            - 1
        )
        predicted = F.get(F.lit(self.labels).cast("array<string>"), argmax)
        passthrough_cols = [name for name in df.columns if name != "clues"]
        return scored.select(
            *passthrough_cols, "probabilities", predicted.alias("predicted")
        )

    def probability(self, *labels: str) -> Column:
        """Sum the labels' probabilities in ``predict`` output. Unknown labels contribute 0."""
        label_indices = (
            index for index, label in enumerate(self.labels) if label in labels
        )
        return sum(
            (F.get("probabilities", index) for index in label_indices), F.lit(0.0)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new directory; an existing model is never overwritten."""
        create_literal_df(spark, [[self.labels]], _LABELS_SCHEMA).write.json(
            f"{folder}/labels"
        )
        if self.model is not None:
            self.model.write().session(spark).save(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        labels = (
            spark.read.schema(_LABELS_SCHEMA).json(f"{folder}/labels").first().labels
        )
        return cls(
            labels, PipelineModel.load(f"{folder}/model") if len(labels) > 1 else None
        )
