"""Evaluate an external model's predictions and the persistence baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.scores import METRICS, SPLIT_SCORES, SPLITS
from barsmith.operators import evaluation
from barsmith.operators.datasets import labelled_rows
from barsmith.operators.verdicts import as_verdicts, side_by_side
from barsmith.plans.results import Results
from barsmith.queries.bars import LATEST_BAR_SQL, latest_bar
from barsmith.queries.datasets import NUMBERED_LABELS_SQL
from barsmith.queries.indicators import RULE_SIGNALS_SQL, feature_table
from barsmith.sources.folders import create_scratch_folder
from barsmith.sources.inputs import read_table

CONFUSION_METRICS_SQL = """
    count(*) FILTER (predicted AND label = 1) AS tp, count(*) FILTER (predicted AND label = 0) AS fp,
    count(*) FILTER (NOT predicted AND label = 1) AS fn, count(*) FILTER (NOT predicted AND label = 0) AS tn,
    floor(10000 * (tp + tn) / (tp + fp + fn + tn) + 0.5) / 10000 AS accuracy,
    floor(10000 * tp / greatest(tp + fp, 1) + 0.5) / 10000 AS "precision",
    floor(10000 * tp / greatest(tp + fn, 1) + 0.5) / 10000 AS recall,
    floor(20000 * tp / greatest(2 * tp + fp + fn, 1) + 0.5) / 10000 AS f1
"""


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.distinct_predictions(read_table(spark, data_dir, "model_scores"))


def _latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = evaluation.model_summary(_predictions(spark, data_dir))
    return evaluation.verdicts_on_latest_bars(latest_bar(spark, data_dir), summary)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per ticker, side and split."""
    return evaluation.classification_metrics(_predictions(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""
SELECT ticker, side, split, {CONFUSION_METRICS_SQL}
FROM (SELECT DISTINCT *, probability > 0.5 AS predicted FROM model_scores)
WHERE label IN (0, 1) AND NOT isnan(probability) GROUP BY ticker, side, split
"""


def next_bar_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest prediction, which is its forecast for the next bar."""
    return evaluation.last_predictions(read_table(spark, data_dir, "model_scores"))


NEXT_BAR_PREDICTION_SQL = """
SELECT ticker, side, date, if(probability > 0.5 AND NOT isnan(probability), 1, 0) AS prediction
FROM model_scores QUALIFY row_number() OVER (PARTITION BY ticker, side ORDER BY date DESC) = 1
"""


def metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row of train and test metrics per ticker and model, filling missing metrics with zero."""
    results = Results(spark, create_scratch_folder(spark, "metrics"))
    results.model_metrics.append(
        evaluation.metrics_log(_latest_forecasts(spark, data_dir)), results.next_batch()
    )
    return results.model_metrics.read().select("date", "ticker", "model", *SPLIT_SCORES)


PIVOTED_METRICS_SQL = ", ".join(
    f"coalesce(max(m.{metric}) FILTER (m.split = '{split}'), 0) AS {split}_{metric}"
    for split in SPLITS
    for metric in METRICS
)
METRICS_LOG_SQL = f"""
SELECT strftime(l.last_date, '%Y-%m-%d') AS date, l.ticker, l.model, {PIVOTED_METRICS_SQL}
FROM (SELECT *, unnest(['Buy', 'Sell']) AS model FROM ({LATEST_BAR_SQL})) l
LEFT JOIN ({CLASSIFICATION_METRICS_SQL}) m ON m.ticker = l.ticker AND m.side = l.model
GROUP BY l.last_date, l.ticker, l.model
"""


def combine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker with its latest bar and the buy and sell predictions and test accuracies."""
    pivoted = side_by_side(
        as_verdicts(_latest_forecasts(spark, data_dir)),
        ["ticker"],
        pred="prediction",
        accuracy="accuracy",
    )
    return pivoted.select(
        "ticker",
        "date",
        "close",
        "buy_pred",
        "buy_accuracy",
        "sell_pred",
        "sell_accuracy",
    )


COMBINE_PREDICTIONS_SQL = f"""
SELECT l.ticker, l.last_date AS date, l.last_close AS close,
       coalesce(max(p.prediction) FILTER (p.side = 'Buy'), 0) AS buy_pred,
       coalesce(max(m.accuracy) FILTER (p.side = 'Buy'), 0) AS buy_accuracy,
       coalesce(max(p.prediction) FILTER (p.side = 'Sell'), 0) AS sell_pred,
       coalesce(max(m.accuracy) FILTER (p.side = 'Sell'), 0) AS sell_accuracy
FROM ({LATEST_BAR_SQL}) l
LEFT JOIN ({NEXT_BAR_PREDICTION_SQL}) p ON p.ticker = l.ticker
LEFT JOIN ({CLASSIFICATION_METRICS_SQL}) m ON m.ticker = p.ticker AND m.side = p.side AND m.split = 'test'
GROUP BY l.ticker, l.last_date, l.last_close
"""


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the naive forecast that the next bar's signal equals the current one."""
    return evaluation.persistence_baseline(
        labelled_rows(feature_table(spark, data_dir))
    )


PERSISTENCE_BASELINE_SQL = f"""
SELECT ticker, side, {CONFUSION_METRICS_SQL}
FROM (SELECT *, if(side = 'Buy', buy_signal, sell_signal) AS predicted
      FROM ({NUMBERED_LABELS_SQL}) JOIN ({RULE_SIGNALS_SQL}) USING (ticker, date))
WHERE label_source = 'signal' AND i >= n - ceil(n / 5) GROUP BY ticker, side
"""
