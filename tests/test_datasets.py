"""Boundary tests for minimum row counts, fallback labels, class weights, splits and folds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsmith.operators import datasets
from barsmith.operators.features import FEATURES, LABELS, feature_table
from barsmith.queries import indicators
from tests.compare import assert_rows
from tests.made_up import make_bars_df, day, make_df, random_walk


def make_features_df(spark, buy_labels, rsi=None):
    """Build a single-ticker feature table with the given buy labels and RSI overrides. All sell labels are 0."""
    schema = {
        "ticker": "string",
        "date": "date",
        "rsi": "double",
        **dict.fromkeys(LABELS, "int"),
    }
    rows = [
        ("A", day(index), (rsi or {}).get(index, 50.0), label, 0)
        for index, label in enumerate(buy_labels)
    ]
    return make_df(spark, schema, rows).withColumns(
        dict.fromkeys(("close", *FEATURES[1:]), F.lit(1.0))
    )


def test_training_requires_at_least_56_bars(spark):
    bars_df = make_bars_df(
        spark, A=random_walk(55, seed=1), B=random_walk(56, seed=1), C=[1.0]
    )
    expected = [("A", 55, 29, False), ("B", 56, 30, True), ("C", 1, 0, False)]
    assert_rows(datasets.row_counts(feature_table(bars_df)), expected)


def test_flat_series_has_one_class_with_signal_and_fallback_labels(spark):
    summary_df = datasets.series_summary(
        feature_table(make_bars_df(spark, spread=0, A=[100] * 60, B=[1.0]))
    )
    expected = [("A", "one_class", None), ("B", "too_few_rows", None)] * 2
    assert_rows(summary_df.select("ticker", "status", "label_source"), expected)


def test_each_side_falls_back_independently_to_same_row_rsi(spark):
    labelled_df = datasets.labelled_rows(
        make_features_df(spark, [1] + [0] * 29, rsi={3: 65.0, 4: 65.1, 5: 20.0})
    )
    positives_df = labelled_df.filter("label = 1").select(
        "side", "date", "label_source"
    )
    assert_rows(positives_df, [("Buy", day(0), "signal"), ("Sell", day(4), "fallback")])


@pytest.mark.parametrize(("rows", "test_rows"), [(30, 6), (31, 7), (35, 7)])
def test_split_holds_out_last_20_percent_rounded_up(spark, rows, test_rows):
    labelled_df = datasets.labelled_rows(
        make_features_df(spark, [1] + [0] * (rows - 1))
    ).orderBy("date")
    assert [row.split for row in labelled_df.collect()] == ["train"] * (
        rows - test_rows
    ) + ["test"] * test_rows


def test_class_weight_includes_test_labels_unless_train_only(spark):
    series_df = datasets.packed_series(
        make_features_df(spark, [1, 1] + [0] * 27 + [1])
    ).filter("side = 'Buy'")
    assert series_df.first().class_weight == 9
    assert datasets.with_train_only_weight(series_df).first().class_weight == 11


def test_walk_forward_splits_32_rows_into_five_folds(spark):
    folds_df = datasets.walk_forward_folds(
        datasets.labelled_rows(make_features_df(spark, [1] + [0] * 31))
    )
    expected = [
        (fold, day(index), "train" if index < test_start else "test")
        for fold, test_start in enumerate([7, 12, 17, 22, 27])
        for index in range(test_start + 5)
    ]
    assert_rows(folds_df.select("fold", "date", "split"), expected)


def test_packed_series_match_labelled_rows_in_date_order(spark, awkward_dir):
    features_df = indicators.feature_table(spark, awkward_dir)
    unpacked_rows = [
        (
            series.ticker,
            series.side,
            position,
            *row,
            series.train_rows,
            series.class_weight,
        )
        for series in datasets.packed_series(features_df)
        .filter("status = 'ok'")
        .collect()
        for position, row in enumerate(
            zip(series.dates, series.features, series.labels, strict=True)
        )
    ]
    columns = (
        "ticker",
        "side",
        "position",
        "date",
        F.array(*FEATURES),
        "label",
        "train_rows",
        "class_weight",
    )
    assert (
        sorted(datasets.labelled_rows(features_df).select(*columns).collect())
        == sorted(unpacked_rows)
        != []
    )


@pytest.mark.parametrize("operator", [datasets.training_frame, datasets.packed_series])
def test_error_lists_missing_columns(spark, operator):
    with pytest.raises(ValueError, match="missing columns: obv, sell_signal_future"):
        operator(make_features_df(spark, [0]).drop("obv", "sell_signal_future"))
