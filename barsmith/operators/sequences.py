"""Ordered window aggregations for skewed keys that are too large for one task.

A plain window shuffles all rows of a key to one task. Here the rows are first range-partitioned into
contiguous blocks, which are processed in parallel. Only a few rows per block are then shuffled together
to carry state across block boundaries. Results do not depend on where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.sources.folders import materialize


@dataclass(frozen=True)
class Ordering:
    """A row ordering: partitioned by ``keys`` and sorted by the ``order`` columns with nulls last."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def cut(self, df: DataFrame) -> DataFrame:
        """Add an increasing ``block`` number. Range partitioning keeps block sizes balanced regardless of skew.

        Range bounds are sampled, so block assignment is non-deterministic. Materialize the result before
        joining it with anything derived from it.
        """
        return df.repartitionByRange(*self.keys, *self._sorted()).withColumn(
            "block", F.spark_partition_id()
        )

    def within(self, partition_col: str) -> WindowSpec:
        """Return an ordered window partitioned by the keys and ``partition_col``."""
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self._sorted())

    def place(self) -> Column:
        """Return a struct sort key that matches the row order within a key."""
        fields = [
            field
            for name in self.order
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        ]
        return F.struct(*fields)

    def _sorted(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order]


def _aggregate_preceding_rows(
    df: DataFrame,
    ordering: Ordering,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """``merge`` the aggregates over preceding blocks and over preceding rows in the block. Either may be null."""
    blocks = materialize(ordering.cut(df), "blocks")
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*ordering.keys).orderBy("block").rowsBetween(*frame)
    )
    preceding_rows = ordering.within("block").rowsBetween(*frame)
    prefix_aggs = (
        blocks.groupBy(*ordering.keys, "block")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: aggregate(F.col(name)).over(preceding_blocks) for name in values}
        )
    )
    merged_cols = {
        name: merge(F.col(name), aggregate(value).over(preceding_rows))
        for name, value in values.items()
    }
    return (
        blocks.join(prefix_aggs, [*ordering.keys, "block"])
        .withColumns(merged_cols)
        .select(*df.columns, *values)
    )


def with_running_totals(
    df: DataFrame, ordering: Ordering, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key running total, including the current row, for each of the non-null ``amounts``."""
    preceding_totals = _aggregate_preceding_rows(
        df, ordering, amounts, F.sum, lambda *sums: sum(map(F.zeroifnull, sums))
    )
    return preceding_totals.withColumns(
        {name: F.col(name) + amount for name, amount in amounts.items()}
    )


def with_preceding_max(
    df: DataFrame, ordering: Ordering, values: Mapping[str, Column]
) -> DataFrame:
    """Add the maximum of each of ``values`` over the key's preceding rows; null on the first row."""
    return _aggregate_preceding_rows(df, ordering, values, F.max, F.greatest)
