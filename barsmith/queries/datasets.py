"""Training dataset queries: feature rows, labels, eligibility checks, class weights, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import datasets
from barsmith.operators.features import FEATURES
from barsmith.queries.bars import CLEAN_BARS_SQL
from barsmith.queries.indicators import FEATURE_TABLE_SQL, feature_table

HAS_ALL_FEATURES_SQL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)


def _series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.series_summary(feature_table(spark, data_dir))


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.labelled_rows(feature_table(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no null features, once per side, with that side's label."""
    return datasets.training_frame(feature_table(spark, data_dir))


TRAINING_FRAME_SQL = f"""
SELECT ticker, side, date, {", ".join(FEATURES)}, if(side = 'Buy', buy_signal_future, sell_signal_future) AS label
FROM (SELECT *, unnest(['Buy', 'Sell']) AS side FROM ({FEATURE_TABLE_SQL}) WHERE {HAS_ALL_FEATURES_SQL})
"""
SIGNAL_AND_RELAXED_LABELS_SQL = f"""
SELECT ticker, side, date, label, if(side = 'Buy', rsi < 35, rsi > 65)::INTEGER AS relaxed FROM ({TRAINING_FRAME_SQL})
"""


def min_rows_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the tickers that have enough complete feature rows for training."""
    return datasets.row_counts(feature_table(spark, data_dir))


MIN_ROWS_GATE_SQL = f"""
SELECT ticker, count(*) AS bar_count, count(*) FILTER ({HAS_ALL_FEATURES_SQL}) AS complete_rows,
       complete_rows >= 30 AS enough_rows
FROM ({FEATURE_TABLE_SQL}) GROUP BY ticker
"""


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label classes per ticker and side under the default and relaxed rules."""
    return (
        _series_summary(spark, data_dir)
        .filter("complete_rows > 0")
        .selectExpr(
            "ticker",
            "side",
            "signal_positives AS positives",
            "complete_rows - signal_positives AS negatives",
            "signal_classes AS classes",
            "fallback_classes",
        )
    )


CLASS_COUNT_SQL = f"""
SELECT ticker, side, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       count(DISTINCT label)::INTEGER AS classes, count(DISTINCT relaxed)::INTEGER AS fallback_classes
FROM ({SIGNAL_AND_RELAXED_LABELS_SQL}) GROUP BY ticker, side
"""


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a model can be trained for each ticker and side, with the reason if it cannot."""
    return _series_summary(spark, data_dir).select(
        "ticker", "side", "complete_rows", "status", "label_source"
    )


MODEL_STATUS_SQL = f"""
SELECT ticker, side, coalesce(positives + negatives, 0) AS complete_rows,
       CASE WHEN complete_rows < 30 THEN 'too_few_rows'
            WHEN classes = 1 AND fallback_classes = 1 THEN 'one_class' ELSE 'ok' END AS status,
       if(status = 'ok', if(classes = 2, 'signal', 'fallback'), NULL) AS label_source
FROM (SELECT DISTINCT ticker, unnest(['Buy', 'Sell']) AS side FROM ({CLEAN_BARS_SQL}))
LEFT JOIN ({CLASS_COUNT_SQL}) USING (ticker, side)
"""


def fallback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trainable series, falling back to the relaxed rule if the signal labels have only one class."""
    return _labelled_rows(spark, data_dir).select(
        "ticker", "side", "date", "label", "label_source"
    )


FALLBACK_LABELS_SQL = f"""
SELECT ticker, side, date, if(mixed, label, relaxed) AS label, if(mixed, 'signal', 'fallback') AS label_source
FROM (SELECT *, count(*) OVER series AS n, min(label) OVER series < max(label) OVER series AS mixed,
             min(relaxed) OVER series < max(relaxed) OVER series AS relaxed_mixed
      FROM ({SIGNAL_AND_RELAXED_LABELS_SQL}) WINDOW series AS (PARTITION BY ticker, side))
WHERE n >= 30 AND (mixed OR relaxed_mixed)
"""
NUMBERED_LABELS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY ticker, side ORDER BY date) - 1 AS i,
       count(*) OVER (PARTITION BY ticker, side) AS n
FROM ({FALLBACK_LABELS_SQL})
"""


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's positive class weight to correct for class imbalance."""
    return datasets.filter_trainable(_series_summary(spark, data_dir)).selectExpr(
        "ticker",
        "side",
        "positives",
        "complete_rows - positives AS negatives",
        "class_weight",
    )


CLASS_WEIGHT_SQL = f"""
SELECT ticker, side, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       negatives / greatest(positives, 1) AS class_weight
FROM ({FALLBACK_LABELS_SQL}) GROUP BY ticker, side
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series chronologically into train (first 80%) and test (last 20%) sets."""
    return _labelled_rows(spark, data_dir).select(
        "ticker", "side", "date", "label", "split"
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT ticker, side, date, label, if(i < n - ceil(n / 5), 'train', 'test') AS split FROM ({NUMBERED_LABELS_SQL})
"""


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window, walk-forward validation folds for each series."""
    return datasets.walk_forward_folds(_labelled_rows(spark, data_dir)).select(
        "ticker", "side", "fold", "date", "split"
    )


WALK_FORWARD_FOLDS_SQL = f"""
SELECT ticker, side, fold, date, if(i < n - (5 - fold) * (n // 6), 'train', 'test') AS split
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM ({NUMBERED_LABELS_SQL}))
WHERE i < n - (4 - fold) * (n // 6)
"""
