"""Confusion matrix counts and the classification metrics derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = SPLITS = ("train", "test")

# The (prediction, label) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

# Numerator and denominator of each metric.
METRICS = {
    "accuracy": ("{tp} + {tn}", "{tp} + {fp} + {fn} + {tn}"),
    "precision": ("{tp}", "{tp} + {fp}"),
    "recall": ("{tp}", "{tp} + {fn}"),
    "f1": ("2 * {tp}", "2 * {tp} + {fp} + {fn}"),
}

SPLIT_SCORES = tuple(f"{split}_{metric}" for split in SPLITS for metric in METRICS)


def is_above_half(col_name: str) -> Column:
    """Check whether a column exceeds 0.5. False for null and for NaN, which Spark orders above all numbers."""
    return F.expr(f"coalesce(nanvl(`{col_name}`, 0) > 0.5D, false)")


def predicted_class(probability_col: str = "probability") -> Column:
    """Return 1 where the probability exceeds 0.5, otherwise 0."""
    return is_above_half(probability_col).cast("int")


def confusion_counts(split: str | None = None) -> list[Column]:
    """Build confusion matrix aggregates over ``prediction`` and ``label``: ``tp`` etc., or ``<split>_tp`` for a split."""
    prefix, split_filter = (
        (f"{split}_", f"AND split = '{split}'") if split else ("", "")
    )
    return [
        F.expr(
            f"count_if(prediction = {prediction} AND label = {label} {split_filter}) AS {prefix}{name}"
        )
        for name, (prediction, label) in CONFUSION_CELLS.items()
    ]


def _metric_fraction(metric: str, split: str | None) -> list[str]:
    count_cols = {
        name: f"{split}_{name}" if split else name for name in CONFUSION_CELLS
    }
    return [f"({template.format(**count_cols)})" for template in METRICS[metric]]


def score(metric: str) -> Column:
    """Compute one of the ``METRICS`` from the confusion counts, returning 0 if the denominator is zero."""
    numerator, denominator = _metric_fraction(metric, None)
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")


def rounded_score(metric: str, split: str | None = None) -> Column:
    """Compute a metric rounded half up to four decimals. Integer arithmetic keeps exact halves from rounding down."""
    numerator, denominator = _metric_fraction(metric, split)
    return F.expr(
        f"((20000 * {numerator} + {denominator}) div greatest(2 * {denominator}, 1)) / 1e4"
    )


def area_under_roc(labels_col: str, probabilities_col: str) -> Column:
    """Compute ROC AUC from two array columns as the fraction of correctly ranked (positive, negative) pairs.

    Ties count as half, and the result is null if there are no such pairs. Pairs are counted from the rank sum of
    the positives, once with ties broken in their favour and once against.
    """

    def sum_positive_ranks(tie_sign: int) -> Column:
        rows = F.zip_with(
            probabilities_col,
            labels_col,
            lambda prob, label: F.struct(prob, (tie_sign * label).alias("label")),
        )
        ranks = F.transform(
            F.sort_array(rows), lambda row, rank: F.abs(row.label) * rank
        )
        return F.aggregate(ranks, F.lit(0.0), lambda acc, rank: acc + rank)

    n_positives = F.size(F.array_remove(labels_col, 0)).cast("bigint")
    concordant_pairs = (
        sum_positive_ranks(1) + sum_positive_ranks(-1) - n_positives * (n_positives - 1)
    ) / 2
    return F.try_divide(
        concordant_pairs, n_positives * (F.size(labels_col) - n_positives)
    )
