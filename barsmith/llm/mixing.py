"""Resample sources to target word-count proportions using entropy balancing (Hainmueller, 2012).

Among all capped sampling rates that meet each source's target, entropy balancing selects those with minimum
relative entropy to the baseline of one copy per document. The rates have the form ``min(cap, exp(tilt * size))``
with one tilt parameter per source, so long documents absorb most of the change and short ones stay near one copy.
The tilts are solved with Newton's method on the convex dual, using one Spark aggregation per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.steps import (
    with_range_blocks,
    stored,
    union_all,
    with_exclusive_prefix_sum,
)
from barsmith.llm.tables import nest_rows, text_or_empty
from barsmith.llm.words import WORD_PATTERN
from barsmith.sources.folders import materialize

Weights = Mapping[str | None, float]

# Targets and tilts are collected to the driver and broadcast, one row per source.
MAX_SOURCES = 100_000
TOLERANCE, MAX_NEWTON_STEPS = 1e-7, 200


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return dict(
        zip(
            (
                row.source
                for row in _collect_per_source(docs.select("source").distinct())
            ),
            cycle(weights),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each row.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to the sources by weight. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed. ``copies`` is the
    rate rounded down or up so that each source deviates from its target by at most half its longest document.
    The plan is deterministic for the same rows and ``seed``.

    Null is treated as a separate source, and a source without a weight is allocated no words. A text that is null
    or has no words gets size 0 and one copy. Texts are never truncated. Rows with the same id (including null),
    source and size are all counted and get the same number of copies. Other columns are ignored, and empty input
    produces empty output. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    units = _planned_units(docs, weights, budget, max_copies, seed)
    exploded = units.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select("unit.*", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``copies`` from ``plan_mix``, preserving all columns including ``doc_id``."""
    copies = (
        _planned_units(docs, weights, budget, max_copies, seed)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    # Wrapping the join key in explode() stops Spark from recomputing the word count each time the key is used.
    joined = nest_rows(docs, F.explode(F.array(_sampling_unit())).alias("unit")).join(
        copies.hint("shuffle_hash"), "unit"
    )
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def allocate_capped_targets(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its limit."""
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (total - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_limit = uncapped & (targets > limits)
        if not over_limit.any():
            break
        targets[over_limit] = limits[over_limit]
        uncapped &= ~over_limit
    return targets


def _sampling_unit() -> Column:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.col("source").alias("source"),
        size.alias("size"),
    )


def _collect_per_source(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def _source_table(spark: SparkSession, **values: np.ndarray | pa.Array) -> DataFrame:
    """Build a broadcast lookup table from arrays indexed by ``source_no``."""
    table = pa.table(values)
    return F.broadcast(
        spark.createDataFrame(
            table.append_column("source_no", pa.array(np.arange(len(table))))
        )
    )


def _with_source_values(df: DataFrame, **values: np.ndarray) -> DataFrame:
    return df.join(_source_table(df.sparkSession, **values), "source_no")


def _sums_by_source(df: DataFrame, n_sources: int, *values: Column) -> np.ndarray:
    """Sum each column in ``values`` by source, returning one array per column indexed by ``source_no``."""
    sums = np.zeros((n_sources, len(values)))
    for source_no, *source_sums in (
        df.groupBy("source_no").agg(*map(F.sum, values)).collect()
    ):
        sums[source_no] = [float(value or 0) for value in source_sums]
    return sums.T


@stored
def _planned_units(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    if max_copies < 1 or budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "max_copies must be at least 1, and neither the budget nor a weight negative"
        )
    units = docs.groupBy(_sampling_unit().alias("unit")).agg(F.count("*").alias("rows"))
    units = materialize(
        units.selectExpr("*", "unit.source", "unit.size", "unit.size * rows AS words"),
        "units",
    )
    sources = _collect_per_source(
        units.groupBy("source").agg(F.sum("words").alias("words"))
    )
    sizes = np.array([row.words for row in sources], np.int64)
    source_weights = np.array([weights.get(row.source, 0) for row in sources], float)
    targets = allocate_capped_targets(
        budget * sizes.sum(), source_weights, max_copies * sizes
    )

    source_names = _source_table(
        docs.sparkSession, name=pa.array([row.source for row in sources], pa.string())
    )
    units = units.join(source_names, F.col("source").eqNullSafe(F.col("name")))
    tilts = _solve_tilts(units, sizes, targets, max_copies)
    units_with_tilts = _with_source_values(
        units, source_size=sizes, target=targets, tilt=tilts
    )
    rounded = _round_rates(
        units_with_tilts.withColumn("rate", _sampling_rate(max_copies)), targets, seed
    )
    return rounded.select("unit", "rows", "source_size", "target", "rate", "copies")


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_tilts(
    units: DataFrame, sizes: np.ndarray, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for each source's tilt using Newton's method on the dual problem.

    The gradient is the sampled word count minus the target, and the Hessian is diagonal. The cap makes the
    gradient non-smooth, so a step that leaves the interval bracketing the root falls back to bisection.
    """
    histogram = materialize(
        units.groupBy("source_no", "size").agg(F.sum("words").alias("words")), "sizes"
    )
    # Every document with at least one word has rate 0 at the lower bound and the capped rate at the upper bound.
    low = np.full(len(sizes), -1000.0)
    high = np.full(len(sizes), math.log(max_copies) + 1)
    tilts = np.select([targets <= 0, targets >= max_copies * sizes], [low, high], 0.0)
    sampled_words = F.col("words") * _sampling_rate(max_copies)
    derivative = F.when(
        _sampling_rate(max_copies) < max_copies, sampled_words * F.col("size")
    )
    # Decimal sums are independent of row order, which makes the tilts exactly reproducible.
    terms = [term.cast("decimal(38, 12)") for term in (sampled_words, derivative)]
    for _ in range(MAX_NEWTON_STEPS):
        totals, hessian = _sums_by_source(
            _with_source_values(histogram, tilt=tilts), len(sizes), *terms
        )
        gradient = totals - targets
        unconverged = np.abs(gradient) > TOLERANCE * np.maximum(targets, 1)
        if not unconverged.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        proposed = tilts - gradient / np.maximum(hessian, 1e-12)
        tilts = np.select(
            [~unconverged, (low < proposed) & (proposed < high)],
            [tilts, proposed],
            (low + high) / 2,
        )
    raise ArithmeticError(f"the mix did not converge in {MAX_NEWTON_STEPS} steps")


def _round_rates(rates: DataFrame, targets: np.ndarray, seed: int) -> DataFrame:
    """Round all rates down, then flip the rounding of documents in random order to approach each source's target.

    The order follows Pareto sampling (Rosén, 1997), where a document's selection probability tracks the
    fractional part of its rate. The first pass gets as close to the target as that order allows. Later passes
    correct the remaining deficit or surplus using progressively smaller documents.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "unit"), F.lit(2**40)) + 0.5) / 2**40
    direction = F.signum("missing").cast("int")
    gap = F.abs("missing")
    fraction = F.col("rate") - F.floor("rate")
    pareto_key = direction * uniform / (1 - uniform) * (1 - fraction) / fraction
    sort_keys = ["source_no", "turn", "unit"]
    rounded = rates.withColumn("copies", F.floor("rate"))
    for min_fit_fraction in (0.5, 1.0, 0.5):
        (sampled_words,) = _sums_by_source(
            rounded, len(targets), F.col("words") * F.col("copies")
        )
        with_residuals = _with_source_values(rounded, missing=targets - sampled_words)
        required_gap = min_fit_fraction * F.col("words")
        eligible = (direction * (F.col("rate") - F.col("copies")) > 0) & (
            required_gap <= gap
        )
        candidates = with_range_blocks(
            with_residuals.filter(eligible).withColumn("turn", pareto_key), sort_keys
        )
        candidates = with_exclusive_prefix_sum(
            candidates, "before", F.col("words"), sort_keys, ["source_no"]
        )
        adjustment = F.when(F.col("before") + required_gap <= gap, direction).otherwise(
            0
        )
        parts = (
            candidates.withColumn("copies", F.col("copies") + adjustment),
            with_residuals.filter(~eligible),
        )
        rounded = materialize(
            union_all(part.select(*rounded.columns) for part in parts), "copies"
        )
    return rounded
