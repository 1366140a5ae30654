"""Tests for per-ticker and pooled models: holdout performance, output consistency and failure isolation."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.boosting import TreeParams, fit
from barsmith.functions.scores import SPLIT_SCORES
from barsmith.operators import models
from barsmith.operators.datasets import filter_trainable
from barsmith.operators.features import LABELS
from barsmith.operators.fitting import apply_models, fit_models
from barsmith.queries.bars import LATEST_BAR_SQL, clean_bars
from barsmith.queries.evaluation import PERSISTENCE_BASELINE_SQL
from barsmith.queries.indicators import feature_table
from tests.compare import connect

SERIES_KEY = ["ticker", "side"]
SMALL_MODEL_PARAMS = TreeParams(n_estimators=10, learning_rate=0.3)


def sql_to_pandas(sql, data_dir):
    relation = connect(data_dir).sql(sql)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def to_sorted_tuples(pdf, *columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def test_failed_fit_does_not_affect_other_series(spark, awkward_dir):
    series_df = models.build_model_inputs(clean_bars(spark, awkward_dir)).coalesce(1)
    corrupted_df = series_df.withColumns(
        {
            "features": F.expr(
                "transform(features, row -> if(ticker = 'WALK', array(double('inf')), row))"
            ),
            "labels": F.expr("if(ticker = 'walk', concat(labels, labels), labels)"),
        }
    )
    baseline, actual = (
        {
            (row.ticker, row.side): row
            for row in models.forecast_signals(df, SMALL_MODEL_PARAMS).collect()
        }
        for df in (series_df, corrupted_df)
    )
    assert actual.keys() == baseline.keys()
    for key, row in actual.items():
        if row.ticker in ("WALK", "walk"):
            assert (baseline[key].status, row.status, row.date) == (
                "ok",
                "fit_failed",
                None,
            )
            assert (
                row.reason.startswith(f"No {row.side} model for {row.ticker}: ")
                and "Error" in row.reason
            )
            assert not any(
                row[name]
                for name in ("train_rows", "test_rows", "prediction", *SPLIT_SCORES)
            )
        else:
            assert row == baseline[key]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_one_class_always_predicts_that_class(spark, label):
    series_df = spark.range(1).selectExpr(
        "array(array(1D), array(2D), array(3D)) AS features",
        f"array({label}, {label}, {1 - label}) AS labels",
        "2L AS train_rows",
        "1D AS class_weight",
    )
    fitted_df = fit_models(
        series_df.withColumn("kept", F.col("features")), ["model", "probabilities"]
    )
    assert (
        fitted_df.first().probabilities == [label] * 3
        and fitted_df.first().model.depth == []
    )
    assert (
        apply_models(fitted_df.selectExpr("model", "kept AS features"))
        .first()
        .probabilities
        == [label] * 3
    )
