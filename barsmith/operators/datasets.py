"""Build training datasets from the feature table: labels, eligibility checks, class weights, splits and folds.

A series here is one ticker and side. Its label is the next bar's rule signal, not the price move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.rules import BUY_SIDE, RELAXED_THRESHOLDS, SELL_SIDE
from barsmith.functions.scores import TEST, TRAIN
from barsmith.operators.features import BY_TICKER, FEATURES, LABELS
from barsmith.sources.schemas import require_columns

SERIES = ("ticker", "side")

MIN_COMPLETE_ROWS = 30
TEST_SPLIT_DIVISOR = 5
NUM_FOLDS = 5

OK = "ok"
TOO_FEW_ROWS = "too_few_rows"
ONE_CLASS = "one_class"
FIT_FAILED = "fit_failed"
NO_BARS = "no_bars"
FROM_SIGNAL, FROM_FALLBACK = "signal", "fallback"

# Label expressions per side: the default, and a fallback for series whose default labels have only one class.
_LABELLINGS = {
    "buy_signal": "buy_signal_future",
    "buy_fallback": f"int(rsi < {RELAXED_THRESHOLDS.buy_below})",
    "sell_signal": "sell_signal_future",
    "sell_fallback": f"int(rsi > {RELAXED_THRESHOLDS.sell_above})",
}

# A row has all features if and only if these three are non-null: ADX has the longest warm-up,
# and at least one of them is null whenever any feature divides by zero. Checking only these
# lets Spark prune the other features when only the labels are selected.
HAS_ALL_FEATURES = (
    "adx IS NOT NULL AND volatility_10d IS NOT NULL AND stoch_k IS NOT NULL"
)


def _unpivot_sides(df: DataFrame, *names: str) -> DataFrame:
    """Unpivot each ``buy_<name>`` and ``sell_<name>`` column pair into ``<name>``, with one row per ``side``."""
    buy_cols, sell_cols = (
        [f"{side}_{name}" for name in names] for side in ("buy", "sell")
    )
    stacked = F.stack(
        F.lit(2), F.lit(BUY_SIDE), *buy_cols, F.lit(SELL_SIDE), *sell_cols
    ).alias("side", *names)
    return df.select("*", stacked).drop(*buy_cols, *sell_cols)


def training_frame(features: DataFrame, keys: Sequence[str] = BY_TICKER) -> DataFrame:
    """Return each complete feature row once per side, with that side's default ``label``."""
    require_columns(features.columns, (*FEATURES, *LABELS), "the feature table")
    unpivoted = _unpivot_sides(features.dropna(subset=list(FEATURES)), "signal_future")
    return unpivoted.selectExpr(
        *keys, "side", "date", *FEATURES, "signal_future AS label"
    )


def class_weight(positive_count: Column, row_count: Column) -> Column:
    """Return the positive-class weight that balances positive and negative rows."""
    return (row_count - positive_count) / F.greatest(positive_count, F.lit(1))


def _from_label_source(name: str) -> Column:
    return F.expr(
        f"if(label_source = '{FROM_FALLBACK}', fallback_{name}, signal_{name})"
    )


def _with_training_plan(counts: DataFrame) -> DataFrame:
    """Derive each series' status, label source, class weight and training size from its row and positive counts."""
    row_count = F.col("complete_rows")
    positive_count = _from_label_source("positives")
    class_counts = {
        f"{source}_classes": F.expr(
            f"int({source}_positives > 0) + int({source}_positives < complete_rows)"
        )
        for source in (FROM_SIGNAL, FROM_FALLBACK)
    }
    source = F.when(F.col("signal_classes") == 2, FROM_SIGNAL).when(
        F.col("fallback_classes") == 2, FROM_FALLBACK
    )
    eligibility_cols = {
        "status": F.when(row_count < MIN_COMPLETE_ROWS, TOO_FEW_ROWS)
        .when(source.isNull(), ONE_CLASS)
        .otherwise(OK),
        "label_source": F.when(row_count >= MIN_COMPLETE_ROWS, source),
    }
    training_cols = {
        "positives": positive_count,
        "class_weight": class_weight(positive_count, row_count),
        "train_rows": F.when(
            F.col("status") == OK, row_count - F.ceil(row_count / TEST_SPLIT_DIVISOR)
        ).otherwise(0),
    }
    return (
        counts.withColumns(class_counts)
        .withColumns(eligibility_cols)
        .withColumns(training_cols)
    )


def filter_trainable(series: DataFrame) -> DataFrame:
    """Keep the series that have enough rows and both classes."""
    return series.filter(F.col("status") == OK)


def with_fit_status(fit_results: DataFrame) -> DataFrame:
    """Set ``status`` to fit_failed on a ``failure``, and add the ``reason`` a series has no model (null otherwise)."""
    cause = (
        F.when(
            F.col("status") == TOO_FEW_ROWS,
            f"it has fewer than {MIN_COMPLETE_ROWS} complete rows",
        )
        .when(F.col("status") == ONE_CLASS, "its labels have only one class")
        .when(F.col("status") == NO_BARS, "there are no bars for it")
        .otherwise(F.col("failure"))
    )
    status = F.when(F.col("failure").isNotNull(), FIT_FAILED).otherwise(F.col("status"))
    reason = F.concat(
        F.lit("No "), "side", F.lit(" model for "), "ticker", F.lit(": "), cause
    )
    return fit_results.withColumns({"status": status, "reason": reason})


def row_counts(
    features: DataFrame, *extra_aggs: Column, keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Count each ticker's bars and complete rows, flag whether it has enough to train on, and add ``extra_aggs``."""
    complete_count = F.count_if(F.expr(HAS_ALL_FEATURES))
    return features.groupBy(*keys).agg(
        F.count("*").alias("bar_count"),
        complete_count.alias("complete_rows"),
        (complete_count >= MIN_COMPLETE_ROWS).alias("enough_rows"),
        *extra_aggs,
    )


def series_summary(
    features: DataFrame, *extra_aggs: Column, keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Return one row per ticker and side with its counts and training eligibility, regardless of series length.

    ``status`` is ok, too_few_rows or one_class. An ok series has a ``label_source``, and its ``positives``
    and ``class_weight`` are computed from the final labels of all its rows. ``train_rows`` holds out the
    last fifth for testing. ``extra_aggs`` are additional aggregates over the ticker's rows.
    """
    positive_counts = (
        F.expr(f"count_if({HAS_ALL_FEATURES} AND {label} = 1) AS {name}_positives")
        for name, label in _LABELLINGS.items()
    )
    ticker_counts = row_counts(features, *positive_counts, *extra_aggs, keys=keys)
    return _with_training_plan(
        _unpivot_sides(ticker_counts, "signal_positives", "fallback_positives")
    )


def labelled_rows(features: DataFrame, keys: Sequence[str] = BY_TICKER) -> DataFrame:
    """Return the rows of trainable series with their final ``label``, 0-based ``position`` and ``split``."""
    date_window = Window.partitionBy(*keys).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "position": F.row_number().over(date_window) - 1,
        "complete_rows": F.count("*").over(full_window),
    }
    for name, label in _LABELLINGS.items():
        columns |= {
            f"{name}_label": F.expr(label),
            f"{name}_positives": F.sum(F.expr(label)).over(full_window),
        }
    with_counts = features.filter(HAS_ALL_FEATURES).withColumns(columns)
    unpivoted = _unpivot_sides(
        with_counts,
        "signal_label",
        "fallback_label",
        "signal_positives",
        "fallback_positives",
    )
    output_cols = {"label": _from_label_source("label"), "split": split_by_position()}
    return filter_trainable(_with_training_plan(unpivoted)).withColumns(output_cols)


def split_by_position() -> Column:
    """Return ``train`` for the first ``train_rows`` positions of a series and ``test`` for the rest."""
    return F.when(F.col("position") < F.col("train_rows"), TRAIN).otherwise(TEST)


def with_fold_sizes(df: DataFrame, n_folds: Column | int = NUM_FOLDS) -> DataFrame:
    """Set ``train_rows`` and ``test_rows`` for each row's 0-based ``fold``.

    The series is split into ``n_folds + 1`` equal parts, with the remainder added to the first. Each fold
    tests on one of the later parts and trains on everything before it.
    """
    return df.withColumns(_fold_sizes(F.col("fold"), n_folds))


def _fold_sizes(fold: Column, n_folds: Column | int) -> dict[str, Column]:
    test_rows = F.floor(F.col("complete_rows") / (n_folds + 1))
    return {
        "train_rows": F.col("complete_rows") - (n_folds - fold) * test_rows,
        "test_rows": test_rows,
    }


def with_folds(df: DataFrame, n_folds: Column | int = NUM_FOLDS) -> DataFrame:
    """Explode each row into one row per expanding-window ``fold`` and apply ``with_fold_sizes``."""
    return with_fold_sizes(
        df.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))),
        n_folds,
    )


def walk_forward_folds(labelled_df: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each row of ``labelled_rows`` once per fold that uses it, with its ``split`` in that fold."""
    fold_rows = with_folds(labelled_df, n_folds).filter(
        "position < train_rows + test_rows"
    )
    return fold_rows.withColumn("split", split_by_position())


def collect_sorted_rows(*fields: str) -> Column:
    """Aggregate a ticker's complete rows, in date order, into an array named ``rows``.

    A ticker has at most one row per day, so even a century of bars takes only a few megabytes.
    """
    struct_fields = ", ".join(
        ["date", "close", *fields, f"array({', '.join(FEATURES)}) AS features"]
    )
    return F.expr(
        f"sort_array(collect_list(struct({struct_fields})) FILTER (WHERE {HAS_ALL_FEATURES})) AS rows"
    )


def packed_series(
    features: DataFrame, keys: Sequence[str] = BY_TICKER, also: Sequence[str] = ()
) -> DataFrame:
    """Pack each series into one row of ``dates``, ``closes``, ``features`` and ``labels`` arrays.

    ``also`` lists additional columns to collect as arrays. The input to a model fit is then a single row,
    which can be joined with folds and settings and shuffled as a unit. Untrainable series are kept, with
    their ``status`` and zero ``train_rows``. ``last_date`` and ``last_close`` come from the ticker's last
    bar, even if its features are incomplete.
    """
    require_columns(features.columns, (*FEATURES, *LABELS), "the feature table")
    label_exprs = (f"{label} AS {name}" for name, label in _LABELLINGS.items())
    series = series_summary(
        features,
        collect_sorted_rows(*label_exprs, *also),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        keys=keys,
    )
    with_arrays = series.selectExpr(
        "*",
        "rows.date AS dates",
        "rows.close AS closes",
        "rows.features AS features",
        f"if(side = '{BUY_SIDE}', rows.buy_signal, rows.sell_signal) AS signal_labels",
        f"if(side = '{BUY_SIDE}', rows.buy_fallback, rows.sell_fallback) AS fallback_labels",
        *(f"rows.{name} AS {name}" for name in also),
    )
    metadata_cols = (
        "side",
        "status",
        "label_source",
        "last_date",
        "last_close",
        "complete_rows",
        "train_rows",
        "class_weight",
    )
    array_cols = (
        "dates",
        "closes",
        *also,
        "features",
        _from_label_source("labels").alias("labels"),
    )
    return with_arrays.select(*keys, *metadata_cols, *array_cols)


def with_packed_folds(series: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fits`` array of expanding-window folds, which share the packed series' features and labels.

    Each element holds the series key, the ``fold`` and its sizes, the ``class_weight`` of its training rows, and
    the ``dates`` and ``closes`` of its test rows.
    """

    def build_fold_struct(fold: Column) -> Column:
        sizes = _fold_sizes(fold, n_folds)
        test_start = sizes["train_rows"].cast("int") + 1
        test_length = sizes["test_rows"].cast("int")
        fields = {
            "fold": fold,
            **sizes,
            "class_weight": _train_only_weight(sizes["train_rows"]),
        }
        fields |= {
            name: F.slice(name, test_start, test_length) for name in ("dates", "closes")
        }
        return F.struct(*SERIES, *(value.alias(name) for name, value in fields.items()))

    return series.withColumn(
        "fits", F.transform(F.sequence(F.lit(0), F.lit(n_folds - 1)), build_fold_struct)
    )


def count_in_train_rows(flags: Column) -> Column:
    """Count the flagged training rows of a packed series, given an array with one flag per row."""
    return F.size(
        F.filter(flags, lambda flag, position: flag & (position < F.col("train_rows")))
    )


def with_train_only_weight(series: DataFrame) -> DataFrame:
    """Recompute the ``class_weight`` of packed series from training rows only, to avoid leaking test labels."""
    return series.withColumn("class_weight", _train_only_weight(F.col("train_rows")))


def _train_only_weight(train_rows: Column) -> Column:
    positives = F.filter(
        "labels",
        lambda label, position: label.cast("boolean") & (position < train_rows),
    )
    return class_weight(F.size(positives), train_rows)
