"""Training, forecasting and diagnostics for the per-ticker buy and sell classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.distribution import repartition_across_cores
from barsmith.functions.boosting import LEAF, TreeParams
from barsmith.functions.rules import signal_name
from barsmith.functions.scores import SPLITS, predicted_class
from barsmith.operators.datasets import (
    FROM_SIGNAL,
    HAS_ALL_FEATURES,
    OK,
    SERIES,
    count_in_train_rows,
    collect_sorted_rows,
    packed_series,
    split_by_position,
    filter_trainable,
    with_fit_status,
)
from barsmith.operators.evaluation import lift_over_baseline, model_summary
from barsmith.operators.features import BY_TICKER, FEATURES, SIGNALS, feature_table
from barsmith.operators.fitting import apply_models, fit_models


def build_model_inputs(bars: DataFrame, keys: Sequence[str] = BY_TICKER) -> DataFrame:
    """Build ``packed_series`` from clean bars. Feature computation, packing and fitting share one shuffle."""
    return packed_series(
        feature_table(repartition_across_cores(bars, *keys), keys=keys), keys
    )


def explode_predictions(fitted: DataFrame, *kept: str) -> DataFrame:
    """Explode fitted series into rows with a ``split``, ``probability`` and ``prediction``.

    A series without a model produces a single row that is null in all but the ``kept`` columns.
    """
    rows = F.posexplode_outer(
        F.arrays_zip("dates", "closes", "labels", "probabilities")
    ).alias("position", "row")
    exploded = fitted.select(*dict.fromkeys([*kept, "train_rows"]), rows).selectExpr(
        "*",
        "row.dates AS date",
        "row.closes AS close",
        "row.labels AS label",
        "row.probabilities AS probability",
    )
    is_scored = F.col("position").isNotNull()
    prediction_cols = {
        "split": F.when(is_scored, split_by_position()),
        "prediction": F.when(is_scored, predicted_class()),
    }
    return exploded.withColumns(prediction_cols).select(
        *kept, "date", "close", "split", "label", "probability", "prediction"
    )


def score_rows(series: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Fit a model for each trainable series and score all of its train and test rows."""
    fitted = fit_models(filter_trainable(series), ["probabilities"], params).filter(
        "probabilities IS NOT NULL"
    )
    return explode_predictions(fitted, *SERIES).drop("close")


def forecast_signals(
    series: DataFrame,
    params: TreeParams = TreeParams(),
    keys: Sequence[str] = BY_TICKER,
) -> DataFrame:
    """Fit and evaluate each series' model, using its prediction for the last row as the next-day forecast.

    Returns one row per series. Without a model, ``status`` and ``reason`` give the cause and the results are zero.
    """
    fitted = with_fit_status(fit_models(series, ["probabilities"], params))
    group_keys = (*keys, "side", "status", "reason", "last_date")
    return model_summary(
        explode_predictions(fitted, *group_keys, "last_close"),
        F.first("last_close").alias("last_close"),
        *(
            F.count_if(F.col("split") == split).alias(f"{split}_rows")
            for split in SPLITS
        ),
        keys=group_keys,
    )


def forecast_with_diagnostics(
    series: DataFrame, params: TreeParams = TreeParams()
) -> DataFrame:
    """Return each series' ``prediction``, or the ``reason`` it has none, with details of any non-finite features."""
    finite_sql = "abs({}) < double('inf')".format
    is_invalid = f"NOT ({finite_sql('array_max(row.features)')} AND {finite_sql('array_min(row.features)')})"
    flagged = series.selectExpr(
        "*",
        f"filter(arrays_zip(dates, features), row -> status = '{OK}' AND {is_invalid}) AS bad",
    )
    invalid_features = (
        F.when(
            F.expr(
                f"exists(bad, row -> NOT {finite_sql(f'row.features[{FEATURES.index(name)}]')})"
            ),
            name,
        )
        for name in sorted(FEATURES)
    )
    diagnostics = {
        "bad_rows": F.size("bad").cast("bigint"),
        "first_bad_date": F.array_min("bad.dates"),
        "bad_features": F.nullif(F.concat_ws(",", *invalid_features), F.lit("")),
    }
    fitted = with_fit_status(
        fit_models(
            flagged.withColumns(diagnostics).drop("bad"), ["probabilities"], params
        )
    )
    return fitted.withColumn(
        "probability", F.try_element_at("probabilities", F.lit(-1))
    ).select(
        *SERIES,
        "complete_rows",
        "status",
        *diagnostics,
        "reason",
        predicted_class().alias("prediction"),
    )


def model_lift(bars: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Compare each model trained on rule signals with a persistence baseline, which repeats today's signal."""
    current_signal = signal_name(*map(F.col, SIGNALS))
    series = packed_series(
        feature_table(repartition_across_cores(bars, "ticker")).withColumn(
            "today", current_signal
        ),
        also=["today"],
    )
    fitted = fit_models(
        series.filter(F.col("label_source") == FROM_SIGNAL), ["probabilities"], params
    )
    test_slice = "slice(arrays_zip(labels, probabilities, today), int(train_rows) + 1, int(complete_rows))"
    test_rows = fitted.selectExpr(
        *SERIES, f"inline({test_slice}) AS (label, probability, today)"
    )
    predictions = {
        "model": predicted_class(),
        "baseline": F.expr("int(today <=> upper(side))"),
    }
    return lift_over_baseline(test_rows.withColumns(predictions))


def train_accuracy() -> Column:
    """Return the accuracy of a fitted series' ``probabilities`` on its training rows."""
    is_correct = F.zip_with(
        "labels", "probabilities", lambda label, prob: label == (prob > 0.5).cast("int")
    )
    return count_in_train_rows(is_correct) / F.col("train_rows")


def train_models(series: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Return the fitted ``model`` for each trainable series, with its size and training accuracy."""
    fitted = fit_models(
        filter_trainable(series), ["model", "probabilities"], params
    ).filter("model IS NOT NULL")
    return fitted.withColumn("train_accuracy", train_accuracy()).selectExpr(
        *SERIES,
        "train_rows",
        "element_at(dates, int(train_rows)) AS train_end",
        "class_weight",
        "size(filter(model.depth, depth -> depth = 0)) AS trees",
        "coalesce(array_max(model.depth), 0) AS deepest",
        "train_accuracy",
        "last_date",
        "model",
    )


def score_new_bars(
    models: DataFrame, features: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Apply each fitted model to the complete feature rows after its ``last_date``. ``keys`` identify the model."""
    cutoff_dates = models.groupBy("ticker").agg(F.min("last_date").alias("last_date"))
    new_features = features.join(cutoff_dates, "ticker").filter(
        f"date > last_date AND {HAS_ALL_FEATURES}"
    )
    series = (
        new_features.groupBy("ticker").agg(collect_sorted_rows()).join(models, "ticker")
    )
    unseen = series.withColumn(
        "rows", F.expr("filter(rows, row -> row.date > last_date)")
    ).filter("size(rows) > 0")
    scored = apply_models(
        unseen.select(*keys, "model", "rows.date", "rows.close", "rows.features")
    )
    rows = F.inline(F.arrays_zip("date", "close", "probabilities")).alias(
        "date", "close", "probability"
    )
    return scored.select(*keys, rows).withColumn("prediction", predicted_class())


def loss_curves(series: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Return each model's train and test log loss after every tree, to show when it starts to overfit."""
    two_class_series = filter_trainable(series).filter(
        "size(array_distinct(slice(labels, 1, int(train_rows)))) = 2"
    )
    losses = F.posexplode(F.arrays_zip("losses.train", "losses.test")).alias(
        "tree", "loss"
    )
    curves = fit_models(two_class_series, ["losses"], params).select(
        *SERIES, "train_rows", "complete_rows", losses
    )
    return curves.selectExpr(
        *SERIES,
        "tree + 1 AS trees",
        "train_rows",
        "complete_rows - train_rows AS test_rows",
        "loss.train AS train_loss",
        "loss.test AS test_loss",
    )


def feature_importance(models: DataFrame) -> DataFrame:
    """Return the number of ``splits`` and the share of total gain (loss reduction) per model and feature."""
    feature_indices = f"sequence(0, {len(FEATURES) - 1})"
    # Append every feature once with a null gain, so that unused features also get a row.
    nodes = models.selectExpr(
        *SERIES, f"concat(model.feature, {feature_indices}) AS number", "model.gain"
    )
    splits = nodes.select(*SERIES, F.inline(F.arrays_zip("number", "gain"))).filter(
        F.col("number") != LEAF
    )
    feature_stats = splits.groupBy(*SERIES, "number").agg(
        F.count("gain").alias("splits"), F.sum("gain").alias("gain")
    )
    ordered_window = Window.partitionBy(*SERIES).orderBy("number")
    model_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return feature_stats.select(
        *SERIES,
        F.lit(list(FEATURES))[F.col("number")].alias("feature"),
        "splits",
        F.coalesce(
            F.try_divide("gain", F.sum("gain").over(model_window)), F.lit(0.0)
        ).alias("gain_share"),
    )
