"""Repartitioning and broadcast helpers for cases where Spark's size estimates are misleading."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.folders import Folder

MAX_BROADCAST_ROWS = 100_000

# Target input file size per task for large tables; about 350,000 bars in Parquet.
FILE_BYTES_PER_TASK = 8 * 2**20
# Maximum number of files to sample when estimating a table's size.
MAX_SAMPLED_FILES = 64


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with at least one partition per core.

    The partition count is explicit because adaptive query execution (AQE) would coalesce partitions by byte size,
    which is a poor proxy for training time. Spark skips this shuffle if an upstream one has the same keys and
    partition count, so that shuffle must also use ``repartition_across_cores``.
    """
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, _configured_partitions(spark)), *keys
    )


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to bound partition size before an aggregation or window on those keys.

    AQE sizes partitions by compressed bytes and never increases their count, but a task's sorts and hash tables
    hold all its rows uncompressed. The count therefore scales with the input file size of ``df``, and is at least
    that of ``repartition_across_cores``. A DataFrame with small or no input files is returned unchanged.
    """
    spark = df.sparkSession
    default_counts = spark.sparkContext.defaultParallelism, _configured_partitions(
        spark
    )
    required_count = math.ceil(_estimate_input_bytes(df) / FILE_BYTES_PER_TASK)
    return (
        df.repartition(max(required_count, *default_counts), *keys)
        if required_count > min(default_counts)
        else df
    )


def _configured_partitions(spark: SparkSession) -> int:
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(int(spark.conf.get(key) or 0) for key in config_keys)


def _estimate_input_bytes(df: DataFrame) -> float:
    if df.isStreaming or not (files := sorted(df.inputFiles())):
        return 0
    sampled_files = files[:: math.ceil(len(files) / MAX_SAMPLED_FILES)]
    return (
        sum(Folder(df.sparkSession, unquote(file)).size() for file in sampled_files)
        * len(files)
        / len(sampled_files)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has few enough rows to broadcast. Assumes narrow rows."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few rows; otherwise it is shuffled as usual. Assumes narrow rows."""
    return F.broadcast(df) if is_broadcastable(df) else df
