"""Parquet tables written in numbered batches, so any write can be safely retried.

Each batch is written to a hidden staging folder and then renamed to ``batch=<number>``. Commits are
atomic, and a batch number that is already committed is not written again. Committed files are never
modified or deleted. Like a streaming checkpoint, a table requires a file system with atomic renames
and a single writer at a time.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.distribution import repartition_across_cores
from barsmith.sources.folders import Folder, materialize, scratch_scope
from barsmith.sources.schemas import Schema, to_ddl, empty_dataframe

INITIAL_BATCH = 0
BUCKETS = 16


class AppendOnlyTable:
    """An append-only table without deduplication. Any Parquet reader can read its folder.

    If ``codec`` is not set, the session's compression codec is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.codec = codec

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 if the table has no batches."""
        return max(self.batches(), default=-1)

    def has(self, batch: int) -> bool:
        return self._batch_folder(batch).exists()

    def size(self, batches: Sequence[int]) -> int:
        """Return the total size in bytes of the given committed batches."""
        return sum(self._batch_folder(batch).size() for batch in batches)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or the given batches, including the ``batch`` column.

        Columns are resolved by name, and those missing from a file are read as null. A missing table or
        batch is treated as empty.
        """
        schema = {**self.schema, "batch": "bigint"}
        folders = [self.folder] if batches is None else map(self._batch_folder, batches)
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def read_after(self, batch: int) -> DataFrame:
        """Read the batches after ``batch``. Unlike a filter, this gives the optimizer an accurate size estimate."""
        return self.read([number for number in self.batches() if number > batch])

    def append(self, df: DataFrame, batch: int, even_if_empty: bool = True) -> None:
        """Write the schema columns present in ``df`` as one batch, unless that batch is already committed."""
        if self.has(batch):
            return
        present = set(df.columns)
        columns = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.schema.items()
            if name in present
        ]
        with self.folder.temporary_child("_staged") as staging_dir:
            output_dir = staging_dir / "rows"
            writer = df.selectExpr(*columns).write
            writer.parquet(
                output_dir.path,
                partitionBy=self.partition_by or None,
                compression=self.codec,
            )
            if (
                even_if_empty
                or not self.spark.read.schema(to_ddl(self.schema))
                .parquet(output_dir.path)
                .isEmpty()
            ):
                output_dir.rename(self._batch_folder(batch))

    def append_next(self, df: DataFrame) -> DataFrame:
        """Append ``df`` under the next batch number and read the committed rows back."""
        batch = self.last_batch() + 1
        self.append(df, batch)
        return self.read([batch]).drop("batch")

    def _batch_folder(self, batch: int) -> Folder:
        return self.folder / f"batch={batch}"


class MergeOnReadTable(ABC):
    """A table that appends changes under increasing batch numbers and merges them at read time.

    The cost of a write therefore scales with the size of the change, not the table. When the changes grow
    larger than the last snapshot, or too many batches accumulate, they are compacted into a new snapshot.
    This limits a read to a small multiple of the table's size. The ``created_in`` and ``updated_in``
    columns record the batches in which each row was inserted and last updated.
    """

    FEWEST_TO_COMPACT, MOST_UNCOMPACTED = 8, 256

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ):
        storage_schema = {**schema, "created_in": "bigint", "updated_in": "bigint"}
        self.key = list(key)
        self.changes = AppendOnlyTable(
            spark, f"{path}/changes", storage_schema, partition_by, codec
        )
        self.snapshots = AppendOnlyTable(
            spark, f"{path}/snapshots", storage_schema, partition_by, codec
        )

    def last_batch(self) -> int:
        """Return the highest merged batch number, or -1 if nothing has been merged yet."""
        return self.changes.last_batch()

    def read(
        self, keys_df: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a batch, optionally filtered to the keys in ``keys_df``.

        The key filter is applied before merging the changes, because Spark would not push a later join down that far.
        """
        snapshot, changes = self._live_batches(before)
        base_df = (
            self.snapshots.read(snapshot)
            if snapshot
            else self.changes.read(changes[:1])
        )
        delta_batches = changes if snapshot else changes[1:]
        key_filter = self._narrowing(keys_df)
        base_df, changes_df = (
            key_filter(df.drop("batch"))
            for df in (base_df, self.changes.read(delta_batches))
        )
        return (
            self._combine(base_df, changes_df, delta_batches)
            if delta_batches
            else base_df
        )

    def compact(self) -> None:
        """Compact all changes into a snapshot. Once it is committed, reads skip the compacted batches."""
        if (last_batch := self.last_batch()) >= 0:
            self.snapshots.append(self._lay_out(self.read()), last_batch)

    @abstractmethod
    def _combine(
        self, base_df: DataFrame, changes_df: DataFrame, batches: Sequence[int]
    ) -> DataFrame:
        """Return the current rows by applying ``changes_df``, read from the later ``batches``, to ``base_df``."""

    def _narrowing(self, keys_df: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        return lambda df: (
            df
            if keys_df is None
            else df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        return df

    def _live_batches(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        snapshot = [batch for batch in self.snapshots.batches() if batch < before][-1:]
        return snapshot, [
            batch
            for batch in self.changes.batches()
            if max(snapshot, default=-1) < batch < before
        ]

    def _commit(self, df: DataFrame, batch: int, even_if_empty: bool = True) -> None:
        """Commit a batch and compact if needed. Ignore retries of committed batches and reject out-of-order ones."""
        if self.changes.has(batch):
            return
        if batch < (last := self.last_batch()):
            raise ValueError(
                f"batch {batch} comes too late for {self.changes.folder.path}, which is at batch {last}"
            )
        created_in = (
            F.coalesce("created_in", F.lit(batch))
            if "created_in" in df.columns
            else F.lit(batch)
        )
        changes_df = df.withColumns(
            {"created_in": created_in, "updated_in": F.lit(batch)}
        )
        self.changes.append(self._lay_out(changes_df), batch, even_if_empty)
        snapshot, changes = self._live_batches()
        if len(changes) >= self.MOST_UNCOMPACTED or (
            len(changes) >= self.FEWEST_TO_COMPACT
            and self._outweigh_base(snapshot, changes)
        ):
            self.compact()

    def _outweigh_base(self, snapshot: Sequence[int], changes: Sequence[int]) -> bool:
        if snapshot:
            return self.changes.size(changes) > self.snapshots.size(snapshot)
        return self.changes.size(changes[1:]) > self.changes.size(changes[:1])


class UpsertTable(MergeOnReadTable):
    """A table that keeps the row from the latest batch for each key."""

    def merge(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        self._commit(df.drop("created_in"), batch)

    def _combine(
        self, base_df: DataFrame, changes_df: DataFrame, batches: Sequence[int]
    ) -> DataFrame:
        """Return the latest row per key.

        Repartitioning by only the first key column lets downstream joins and windows on it avoid a shuffle.
        Keys are unique within a batch, so map-side aggregation would have nothing to reduce.
        """
        return _get_latest_per_key(
            repartition_across_cores(base_df.unionByName(changes_df), self.key[0]),
            self.key,
        )


class VersionedTable(MergeOnReadTable):
    """A table for large datasets that keeps the row with the highest ``version`` per key. Ties keep the existing row.

    Files are partitioned into buckets by the first key column and sorted by key, so reads and merges can prune
    buckets. A merge writes only new keys and newer versions, which makes it idempotent, and a read only has
    to resolve keys that appear in the changes. ``buckets`` is fixed by the first merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        version: str,
        buckets: int = BUCKETS,
    ):
        super().__init__(
            spark, path, {**schema, "bucket": "int"}, key, partition_by=["bucket"]
        )
        self.folder = Folder(spark, path)
        self.version = version
        self._buckets_if_new = buckets

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. The first batch is committed even if empty."""
        batch = self.last_batch() + 1
        if batch == INITIAL_BATCH:
            (self.folder / "_buckets" / str(self._bucket_count())).create()
            self._commit(df.drop("created_in"), batch)
            return
        with scratch_scope(df.sparkSession):
            df = materialize(df.drop("created_in"), "merged")
            stored_df = self.read(df.select(*self.key)).selectExpr(
                *self.key, "created_in", f"`{self.version}` AS held"
            )
            upserts_df = df.join(stored_df, self.key, "left").filter(
                f"held IS NULL OR `{self.version}` > held"
            )
            self._commit(upserts_df, batch, even_if_empty=False)

    def _combine(
        self, base_df: DataFrame, changes_df: DataFrame, batches: Sequence[int]
    ) -> DataFrame:
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(
            _get_latest_per_key(changes_df, self.key)
            if len(batches) > 1
            else changes_df
        )

    def _narrowing(self, keys_df: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        predicate, key_filter = F.lit(True), super()._narrowing(keys_df)
        if keys_df is not None:
            predicate = F.col("bucket").isin(
                [
                    bucket
                    for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
                ]
            )
        return lambda df: key_filter(df.filter(predicate).drop("bucket"))

    def _lay_out(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        return bucketed_df.sortWithinPartitions("bucket", *self.key)

    def _bucket_count(self) -> int:
        return int(
            min((self.folder / "_buckets").names(), default=self._buckets_if_new)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self._bucket_count())).cast("int")


class GroupedTable(MergeOnReadTable):
    """A table with multiple rows per key. Each batch appends rows and may first delete existing rows by key.

    If an ``order`` column is set, a delete can retain rows up to and including a cutoff value in that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        order: str | None = None,
        codec: str | None = None,
    ):
        super().__init__(spark, path, schema, key, codec=codec)
        self.order = order
        cutoff = {"spared_through": schema[order]} if order else {}
        self.discards = AppendOnlyTable(
            spark,
            f"{path}/discards",
            {**{name: schema[name] for name in key}, **cutoff},
        )

    def discard(self, keys_df: DataFrame, batch: int) -> DataFrame:
        """Write tombstones for the keys in ``keys_df`` and return the stored tombstones.

        They take effect once ``batch`` is added. If ``spared_through`` is set, only rows after it are deleted.
        """
        self.discards.append(keys_df, batch, even_if_empty=False)
        return self.discards.read([batch]).drop("batch")

    def add(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` and apply the batch's tombstones in one atomic commit."""
        self._commit(df.drop("created_in"), batch)

    def _combine(
        self, base_df: DataFrame, changes_df: DataFrame, batches: Sequence[int]
    ) -> DataFrame:
        df = base_df.unionByName(changes_df)
        tombstones_df = self.discards.read(batches)
        conditions = [
            *(df[name] == tombstones_df[name] for name in self.key),
            F.col("updated_in") < F.col("batch"),
        ]
        if self.order:
            conditions.append(
                F.col("spared_through").isNull()
                | (F.col(self.order) > F.col("spared_through"))
            )
        return df.join(tombstones_df, conditions, "left_anti")


def _get_latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    values = F.struct(*df.drop(*key, "created_in").columns)
    latest_df = df.groupBy(*key).agg(
        F.max_by(values, "updated_in").alias("last"),
        F.min("created_in").alias("created_in"),
    )
    return latest_df.select(*key, "last.*", "created_in").select(*df.columns)


def merge_action_since(batch: int) -> Column:
    """Classify a keyed row as inserted, updated or kept (unchanged) by the merges after ``batch``."""
    return (
        F.when(F.col("created_in") > batch, "inserted")
        .when(F.col("updated_in") > batch, "updated")
        .otherwise("kept")
    )
