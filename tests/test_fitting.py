"""How the fits of a task are grouped."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from barsmith.functions import boosting
from barsmith.functions.boosting import Sample, TreeParams
from barsmith.operators import fitting


@pytest.mark.parametrize(
    ("rows", "staged", "expected"),
    [
        (100, False, [256, 44]),
        (1000, False, [100] * 3),
        (1000, True, [50] * 6),
        (1000, [100, 200], [100] * 3),
    ],
)
def test_as_many_series_grow_side_by_side_as_their_size_allows(rows, staged, expected):
    samples = [Sample(np.ones((rows, 1)), np.arange(rows) % 2, rows)] * 300
    with patch.object(fitting, "fit", side_effect=lambda group, _: group) as fit:
        fitted = list(
            fitting._fit_samples(enumerate(samples), staged, [None] * len(samples))
        )
    assert [len(call.args[0]) for call in fit.call_args_list] == expected and len(
        fitted
    ) == len(samples)


@pytest.mark.parametrize(
    ("staged", "expected"), [([100, 200, 500], [80] * 2), (True, [20] * 8)]
)
def test_long_fits_grow_in_small_groups_only_if_every_stage_is_kept(staged, expected):
    samples = [
        Sample(np.ones((1000, 1)), np.arange(1000) % 2, 1000, params=TreeParams(500))
    ] * 160
    with patch.object(fitting, "fit", side_effect=lambda group, _: group) as fit:
        fitted = list(
            fitting._fit_samples(enumerate(samples), staged, [None] * len(samples))
        )
    assert [len(call.args[0]) for call in fit.call_args_list] == expected and len(
        fitted
    ) == len(samples)


def test_a_model_serves_the_lower_depth_limits_of_its_own_series_that_it_stays_within():
    features = np.random.default_rng(1).integers(2, size=(400, 2)).astype(float)
    settings = [TreeParams(5, depth, colsample_bytree=1.0) for depth in (2, 7, 1, 5)]
    labellings = features.all(axis=1).astype(int), features[:, 0].astype(int)
    samples = [
        Sample(features, labels, 300, params=params)
        for labels in labellings
        for params in settings
    ]
    families = fitting._group_depth_variants(enumerate(samples), [0] * 4 + [1] * 4)
    with patch.object(fitting, "fit", wraps=boosting.fit) as fit:
        fitted = {
            row: model
            for row, _, model in fitting._fit_depth_groups(
                families, False, [None] * len(samples)
            )
        }
    assert [
        [sample.params.max_depth for sample in call.args[0]]
        for call in fit.call_args_list
    ] == [[7, 7], [1]]
    for row, (nodes, log_odds) in enumerate(boosting.fit(samples)):
        assert np.array_equal(fitted[row][0], nodes) and np.array_equal(
            fitted[row][1], log_odds
        )


def test_loss_curves_are_exact_without_keeping_the_log_odds_of_every_tree():
    features = np.random.default_rng(2).normal(size=(100, 3))
    params = TreeParams(20)
    labels = (features[:, 0] > features[:, 1]).astype(int)
    series = {
        "features": features.tolist(),
        "labels": labels,
        "train_rows": 80,
        "class_weight": 1.0,
    }
    added = pa.schema(
        {"losses": pa.struct(dict.fromkeys(("train", "test"), pa.list_(pa.float64())))}
    )
    with patch.object(fitting, "fit", wraps=boosting.fit) as fit:
        (result,) = fitting._fit_batches(
            [pa.RecordBatch.from_pylist([series])], ["train_rows"], added, params, False
        )
    assert not fit.call_args.args[1]
    ((_, log_odds),) = boosting.fit(
        [Sample(features, labels, 80, params=params)], staged=True
    )
    train, test = np.hsplit(
        -np.log(boosting.probability(log_odds * (2 * labels - 1))), [80]
    )
    assert result["losses"].to_pylist() == [
        {"train": train.mean(axis=1).tolist(), "test": test.mean(axis=1).tolist()}
    ]
