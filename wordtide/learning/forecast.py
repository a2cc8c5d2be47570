"""Forecast each top noun's count in the next window from its recent counts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.operators.charts import top_noun_series, noun_time_window
from wordtide.scratch import materialize

# Lengths, in windows, of the moving-average features. The cumulative mean is also a feature.
LOOKBACKS = (1, 2, 4, 8)


@dataclass(frozen=True)
class Forecast:
    """Predictions, with their RMSE and the RMSE of a naive last-value baseline."""

    rows: DataFrame
    error: float | None
    naive_error: float | None


def _build_examples(series: DataFrame, size: timedelta) -> DataFrame:
    """Build one example per noun and window: prior ``means`` and the target ``count``, if known."""
    step = clock.to_micros(size)
    start_micros = F.unix_micros("window_start")
    window_spec = noun_time_window()
    elapsed_windows = (start_micros - F.min(start_micros).over(window_spec)) / step + 1

    def moving_average(lookback: int) -> Column:
        frame = window_spec.rangeBetween(-(lookback - 1) * step, Window.currentRow)
        return F.sum("count").over(frame) / F.least(elapsed_windows, F.lit(lookback))

    is_last = F.lead("window_start").over(window_spec).isNull()
    next_count = F.coalesce(
        F.sum("count").over(window_spec.rangeBetween(step, step)), F.lit(0)
    )
    return series.select(
        "noun",
        clock.shift(F.col("window_start"), size).alias("window_start"),
        F.array(
            *map(moving_average, LOOKBACKS),
            F.sum("count").over(window_spec) / elapsed_windows,
        ).alias("means"),
        F.col("count").alias("previous_count"),
        F.when(~is_last, next_count).alias("count"),
        F.cume_dist().over(window_spec).alias("progress"),
    )


def _fit_autoregression(examples: DataFrame) -> Column:
    """Fit the model and return its prediction as a column expression over ``means``.

    Falls back to the previous count if the target has no variance.
    """
    if not examples.agg(F.var_pop("count")).first()[0]:
        return F.col("previous_count").cast("double")
    # Variance grows with the count, so the top noun would dominate an unweighted fit.
    weighted = examples.withColumns(
        {"features": array_to_vector("means"), "weight": 1 / (1 + F.array_max("means"))}
    )
    model = LinearRegression(labelCol="count", weightCol="weight", regParam=1e-3).fit(
        weighted
    )
    terms = (
        float(coef) * F.get("means", i) for i, coef in enumerate(model.coefficients)
    )
    return F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0))


def forecast_counts(
    counts: DataFrame, size: timedelta, *, top: int = 100, train_fraction: float = 0.75
) -> Forecast:
    """Fit one autoregressive model on the ``top`` nouns' earlier windows and predict the rest.

    Output rows have ``noun``, ``window_start``, ``predicted_count``, ``previous_count`` and the
    actual ``count``. Each noun's last row is the forecast for the window after the data ends, so
    its ``count`` is null.
    """
    examples = materialize(_build_examples(top_noun_series(counts, top), size))
    is_training = (F.col("progress") <= train_fraction) & F.col("count").isNotNull()
    prediction = _fit_autoregression(examples.filter(is_training)).alias(
        "predicted_count"
    )
    pred_df = examples.filter(~is_training).select(
        "noun", "window_start", prediction, "previous_count", "count"
    )
    residuals = (
        F.col(name) - F.col("count") for name in ("predicted_count", "previous_count")
    )
    rmse_exprs = (F.sqrt(F.avg(residual**2)) for residual in residuals)
    return Forecast(pred_df, *pred_df.agg(*rmse_exprs).first())
