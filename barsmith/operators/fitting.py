"""Fit and apply many small models in parallel, one per row of packed series.

Spark selects the rows, labels, weights and hyperparameters for each fit and evaluates the results.
Only the tree computations run in Python, on Arrow batches.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.functions import boosting
from barsmith.functions.boosting import (
    NODE_DTYPE,
    Sample,
    TreeParams,
    fit,
    stage_tree_counts,
    predict,
    probability,
    predict_per_tree,
)

# Pickle the task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(boosting)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The fields of ``boosting.NODE_DTYPE`` as parallel arrays. A model trained on a single class has no
# nodes and stores that class as its ``constant`` probability.
MODEL_TYPE = (
    "struct<constant: double, depth: array<int>, feature: array<int>, "
    "threshold: array<double>, gain: array<double>, value: array<double>>"
)
OUTPUT_TYPES = {
    "model": MODEL_TYPE,
    "probabilities": "array<double>",
    "staged_test_probabilities": "array<array<double>>",
    "losses": "struct<train: array<double>, test: array<double>>",
}

# Maximum cells (rows times trees) and series fitted together. These cap task memory at about 200 MB.
CELLS_PER_GROUP = 20_000_000
SERIES_PER_GROUP = 256
MIN_PROBABILITY = 1e-15
SCRATCH_BUFFER_BYTES = 30 * 2**20

DATA_ERRORS = (ArithmeticError, LookupError, TypeError, ValueError)
Failures = list[str | None]
Staged = bool | Sequence[int]
DepthGroup = list[tuple[int, Sample]]


def fit_models(
    series: DataFrame, outputs: Sequence[str], params: TreeParams = TreeParams()
) -> DataFrame:
    """Fit one model per row, and replace the row's ``features`` with the requested ``outputs``.

    Requires ``features``, ``labels``, ``train_rows`` and ``class_weight``. A column named after a field
    of ``params`` overrides it. The available outputs, null if there are no training rows or the fit fails, are:

    - ``model``: the fitted trees, for ``apply_models``;
    - ``probabilities``: the probability of label 1 for every row of the series;
    - ``staged_test_probabilities``: the test row probabilities at each tree count in ``stages``;
    - ``losses``: the mean train and test log loss after each tree.

    Also adds ``failure``, which holds the error message of a failed fit and is otherwise null.
    """
    return _fit_in_tasks(
        series, series.drop("features").schema, outputs, params, packed=False
    )


def fit_packed_folds(
    series: DataFrame, outputs: Sequence[str], params: TreeParams = TreeParams()
) -> DataFrame:
    """Like ``fit_models``, but all ``fits`` in a row share one copy of the series' ``features`` and ``labels``.

    Each fit is a struct with the remaining ``fit_models`` input columns, plus the number of ``test_rows`` after
    which the series is truncated. Returns one row per fit, with the fields of that struct.
    """
    fit_schema = series.schema["fits"].dataType.elementType
    return _fit_in_tasks(
        series.select("features", "labels", "fits"),
        fit_schema,
        outputs,
        params,
        packed=True,
    )


def _fit_in_tasks(
    series: DataFrame,
    kept: StructType,
    outputs: Sequence[str],
    params: TreeParams,
    packed: bool,
) -> DataFrame:
    added_schema = StructType.fromDDL(
        ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    )
    fit_fn = partial(
        _fit_batches,
        kept=kept.names,
        added=to_arrow_schema(added_schema),
        params=params,
        packed=packed,
    )
    return series.mapInArrow(
        fit_fn, StructType([*kept, *added_schema]).add("failure", "string")
    )


def apply_models(series: DataFrame) -> DataFrame:
    """Score each row's ``features`` with its ``model``, replacing both columns with ``probabilities``."""
    schema = StructType(
        [
            *series.drop("model", "features").schema,
            *StructType.fromDDL("probabilities array<double>"),
        ]
    )
    return series.mapInArrow(_apply_batches, schema)


class _FitResult(NamedTuple):
    """The result of one fit, with one method per entry of ``OUTPUT_TYPES``."""

    sample: Sample
    stages: Sequence[int]
    staged: Staged
    nodes: np.ndarray
    log_odds: np.ndarray

    def model(self) -> dict:
        constant = None if len(self.nodes) else float(self.sample.labels[0])
        return {
            "constant": constant,
            **{name: self.nodes[name].copy() for name in NODE_DTYPE.names},
        }

    def probabilities(self) -> np.ndarray:
        return probability(self.log_odds[-1])

    def staged_test_probabilities(self) -> list[np.ndarray]:
        tree_counts = stage_tree_counts(self.sample.params.n_estimators, self.staged)
        return [
            probability(self.log_odds[tree_counts.index(n), self.sample.train_rows :])
            for n in self.stages
        ]

    def losses(self) -> dict:
        # Recompute per-tree log-odds one model at a time. Not storing them for the whole group lets it be twice as large.
        log_odds = (
            predict_per_tree(self.nodes, self.sample.features).cumsum(axis=0)
            if len(self.nodes)
            else self.log_odds
        )
        true_label_prob = probability(log_odds * (2 * self.sample.labels - 1))
        train, test = np.hsplit(
            np.abs(np.log(np.maximum(true_label_prob, MIN_PROBABILITY))),
            [self.sample.train_rows],
        )
        return {"train": train.mean(axis=1), "test": test.mean(axis=1)}


def _to_matrix(rows: pa.ListScalar) -> np.ndarray:
    return rows.values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _explode_fits(series: pa.RecordBatch) -> pa.RecordBatch:
    """Explode ``fits`` into one row per fit, with zero-copy views of the parent series' features and labels."""
    fits = pa.RecordBatch.from_struct_array(series["fits"].flatten())
    parent_indices = series["fits"].value_parent_indices()
    row_limits = np.add(fits["train_rows"], fits["test_rows"])
    for name in ("features", "labels"):
        offsets = series[name].offsets.take(parent_indices)
        sizes = series[name].value_lengths().take(parent_indices)
        views = pa.ListViewArray.from_arrays(
            offsets, np.minimum(sizes, row_limits).astype(np.int32), series[name].values
        )
        fits = fits.append_column(name, views)
    return fits


def _fit_batches(
    batches: Iterator[pa.RecordBatch],
    kept: Sequence[str],
    added: pa.Schema,
    params: TreeParams,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    # Once glibc has freed a block this large it reuses smaller ones, instead of mapping fresh pages for every array.
    np.empty(SCRATCH_BUFFER_BYTES, np.uint8)
    for series in batches:
        batch = _explode_fits(series) if packed else series
        parent_indices = (
            series["fits"].value_parent_indices().to_pylist()
            if packed
            else range(len(batch))
        )
        stages = (
            batch["stages"].to_pylist()
            if "stages" in batch.schema.names
            else [()] * len(batch)
        )
        staged = sorted(
            {n_trees for row_stages in stages for n_trees in row_stages or ()}
        )
        outputs = {name: [None] * len(batch) for name in added.names}
        failures: Failures = [None] * len(batch)
        depth_groups = _group_depth_variants(
            _iter_valid_samples(batch, params, failures), parent_indices
        )
        for row, sample, (nodes, log_odds) in _fit_depth_groups(
            depth_groups, staged, failures
        ):
            with _capture_data_errors(failures, row):
                fit_result = _FitResult(sample, stages[row], staged, nodes, log_odds)
                for values, value in zip(
                    outputs.values(), [getattr(fit_result, name)() for name in outputs]
                ):
                    values[row] = value
        output_batch = batch.select(kept)
        for field in added:
            output_batch = output_batch.append_column(
                field, pa.array(outputs[field.name], field.type)
            )
        yield output_batch.append_column("failure", pa.array(failures, pa.string()))


@contextmanager
def _capture_data_errors(failures: Failures, row: int) -> Iterator[None]:
    """Record a data error in ``failures[row]``. Other errors, such as out of memory, still fail the task."""
    try:
        yield
    except DATA_ERRORS as error:
        failures[row] = f"{type(error).__name__}: {error}"


def _iter_valid_samples(
    batch: pa.RecordBatch, params: TreeParams, failures: Failures
) -> Iterator[tuple[int, Sample]]:
    """Yield the index and sample of each batch row that has training data and only finite features."""
    override_cols = [name for name in TreeParams._fields if name in batch.schema.names]
    for row, settings in enumerate(
        batch.select(["train_rows", "class_weight", *override_cols]).to_pylist()
    ):
        train_rows = settings.pop("train_rows")
        class_weight = settings.pop("class_weight")
        if not train_rows:
            continue
        with _capture_data_errors(failures, row):
            features = _to_matrix(batch["features"][row])
            if invalid_count := (~np.isfinite(features)).any(axis=1).sum():
                raise ValueError(
                    f"{invalid_count} rows have features that are not finite"
                )
        if not failures[row]:
            labels = batch["labels"][row].values.to_numpy(zero_copy_only=False)
            yield row, Sample(
                features, labels, train_rows, class_weight, params._replace(**settings)
            )


def _group_depth_variants(
    samples: Iterator[tuple[int, Sample]], parent_indices: Sequence[int]
) -> list[DepthGroup]:
    """Group samples of the same series that differ only in ``max_depth``, in ascending depth order."""
    depth_groups = defaultdict(list)
    for row, sample in sorted(samples, key=_depth_limit):
        data_key = parent_indices[row], len(sample.labels), sample.train_rows
        depth_groups[
            data_key, sample.class_weight, sample.params._replace(max_depth=0)
        ].append((row, sample))
    return list(depth_groups.values())


def _depth_limit(member: tuple[int, Sample]) -> int:
    return member[1].params.max_depth or 0


def _fit_depth_groups(
    groups: list[DepthGroup], staged: Staged, failures: Failures
) -> Iterator[tuple[int, Sample, tuple]]:
    """Fit each group in descending ``max_depth`` order, reusing a model for every lower limit that it satisfies."""
    while groups := [group for group in groups if group]:
        remaining = {group[-1][0]: group for group in groups}
        for row, sample, fitted in _fit_samples(
            (group.pop() for group in groups), staged, failures
        ):
            yield row, sample, fitted
            while remaining[row] and _depth_limit(remaining[row][-1]) >= fitted[0][
                "depth"
            ].max(initial=0):
                yield *remaining[row].pop(), fitted


def _fit_samples(
    samples: Iterator[tuple[int, Sample]], staged: Staged, failures: Failures
) -> Iterator[tuple[int, Sample, tuple]]:
    """Fit samples in size-limited groups that share a schedule. Single-class samples get a constant model."""
    pending = defaultdict(dict)
    cell_counts = defaultdict(int)
    for row, sample in samples:
        shape = (sample.params.n_estimators, len(sample.labels))
        schedule = sample.params.schedule
        if np.ptp(sample.labels[: sample.train_rows]) == 0:
            yield row, sample, (
                np.empty(0, NODE_DTYPE),
                np.broadcast_to(np.inf if sample.labels[0] else -np.inf, shape),
            )
            continue
        pending[schedule][row] = sample
        cell_counts[schedule] += _estimate_cells(*shape, staged)
        if (
            cell_counts[schedule] >= CELLS_PER_GROUP
            or len(pending[schedule]) >= SERIES_PER_GROUP
        ):
            cell_counts[schedule] = 0
            yield from _fit_group(pending.pop(schedule), staged, failures)
    for group in pending.values():
        yield from _fit_group(group, staged, failures)


def _estimate_cells(n_trees: int, n_rows: int, staged: Staged) -> int:
    """Estimate a fit's contribution to ``CELLS_PER_GROUP``. Trees count double if per-tree log-odds are stored.

    Otherwise extra trees add only their nodes on top of the per-row memory, so trees in a large ensemble count half.
    """
    return n_rows * (
        2 * n_trees
        if staged is True
        else max(min(n_trees, TreeParams().n_estimators), n_trees // 2)
    )


def _fit_group(
    group: dict[int, Sample], staged: Staged, failures: Failures
) -> list[tuple[int, Sample, tuple]]:
    """Fit samples together. On a data error, retry them individually so one bad sample does not fail the rest."""
    with (
        suppress(*DATA_ERRORS)
        if len(group) > 1
        else _capture_data_errors(failures, *group)
    ):
        return list(zip(group, group.values(), fit(list(group.values()), staged)))
    to_retry = group.items() if len(group) > 1 else ()
    return [
        fitted
        for row, sample in to_retry
        for fitted in _fit_group({row: sample}, staged, failures)
    ]


def _apply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [
            _predict_probabilities(model, _to_matrix(rows))
            for model, rows in zip(batch["model"], batch["features"])
        ]
        passthrough = batch.drop_columns(["model", "features"])
        yield passthrough.append_column(
            "probabilities", pa.array(scores, pa.list_(pa.float64()))
        )


def _predict_probabilities(model: pa.StructScalar, features: np.ndarray) -> np.ndarray:
    if model["constant"].is_valid:
        return np.full(len(features), model["constant"].as_py())
    nodes = np.rec.fromarrays(
        [model[name].values.to_numpy() for name in NODE_DTYPE.names], dtype=NODE_DTYPE
    )
    return probability(predict(nodes, features))
