"""Building blocks for jobs of many steps: stored results, and running aggregates that no task sees whole."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.sources.folders import materialize, create_scratch_folder, scratch_scope

Order = Sequence[Column | str]

BLOCKS_PER_PARTITION = 4


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once, keep its result in shared scratch space and free the rest."""

    @wraps(build)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark, build.__name__.strip('_'))}/rows"
        with scratch_scope(spark):
            result = build(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def block_count(spark: SparkSession) -> int:
    """How many blocks to cut an ordered table into, so that hashing them fills the partitions evenly."""
    return BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_range_blocks(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``block``, which rises with ``order`` and cuts the rows into ranges of like size.

    The ranges come from a sample, so they are stored: every later reader must see the same ones.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()),
        "ranges",
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, name: str, value: Column, order: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same non-null ``keys``, and drop ``block``.

    ``block`` must rise with ``order``. A task sees one block of a key, or one row for each of its blocks.
    """
    total = F.coalesce("in_block", F.lit(0)) + F.coalesce("carried", F.lit(0))
    return (
        _with_preceding_aggregates(rows, F.sum, value, order, keys)
        .withColumn(name, total)
        .drop("in_block", "carried")
    )


def with_running_max(
    rows: DataFrame, name: str, value: Column, order: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_sum_before``, for the greatest ``value`` up to and including each row."""
    greatest = F.greatest(value, "in_block", "carried")
    return (
        _with_preceding_aggregates(rows, F.max, value, order, keys)
        .withColumn(name, greatest)
        .drop("in_block", "carried")
    )


def _with_preceding_aggregates(
    rows: DataFrame,
    aggregate: Callable,
    value: Column,
    order: Order,
    keys: Sequence[str],
) -> DataFrame:
    earlier = (Window.unboundedPreceding, -1)
    rows_before = (
        Window.partitionBy(*keys, "block").orderBy(*order).rowsBetween(*earlier)
    )
    blocks_before = Window.partitionBy(*keys).orderBy("block").rowsBetween(*earlier)
    blocks = rows.groupBy(*keys, "block").agg(aggregate(value).alias("carried"))
    carried = blocks.withColumn("carried", aggregate("carried").over(blocks_before))
    if not keys:
        # Without keys there is one row per block, and blocks are a small multiple of the partitions.
        carried = F.broadcast(carried)
    return (
        rows.withColumn("in_block", aggregate(value).over(rows_before))
        .join(carried, [*keys, "block"])
        .drop("block")
    )
