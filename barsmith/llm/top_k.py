"""Exact top-k search by inner product, using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are hash-partitioned into shards and queries into blocks, and each block-shard pair is searched in a task
of bounded size. Each dimension is a sorted list, scanned in the direction given by the query component's sign.
Every visited vector is fully scored, and a query stops once the upper bound on unvisited vectors, computed at the
current scan depth, falls below its kth score. Pruning depends on the data: the search stops early if a few
dimensions dominate, but visits nearly every vector if many dimensions have similar weight.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.distribution import repartition_across_cores
from barsmith.llm.tasks import ship_package
from barsmith.sources.folders import materialize

QUERY_BATCH_SIZE = 256
NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to 64-bit integers with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 5, rows_per_block: int = 8192
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the
    smaller id. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Rows with a null id,
    vector or component are dropped, and ids are deduplicated by keeping the smallest vector. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    (queries, n_blocks), (vectors, n_shards) = (
        _assign_hash_blocks(df, rows_per_block) for df in (queries, vectors)
    )
    queries = queries.withColumn("shard", _explode_range(n_shards))
    vectors = vectors.withColumnRenamed("block", "shard").withColumn(
        "block", _explode_range(n_blocks)
    )
    query_groups, vector_groups = (
        repartition_across_cores(df, "block", "shard").groupBy("block", "shard")
        for df in (queries, vectors)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """Index of one shard's vectors, with a sorted list of row indices per dimension. ``ids`` must be ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0)
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores, padded with ``NO_SCORE``. The scan depth doubles each step."""
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        unvisited = np.ones(len(self.ids), bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unvisited.any():
            weights = queries[active]
            next_depth = min(2 * depth + 1, len(self.ids))
            highest = self.rising[::-1][depth:next_depth]
            lowest = self.rising[depth:next_depth]
            scanned = np.zeros_like(unvisited)
            scanned[highest[:, (weights >= 0).any(axis=0)]] = scanned[
                lowest[:, (weights < 0).any(axis=0)]
            ] = True
            rows = np.flatnonzero(scanned & unvisited)
            unvisited[rows] = False
            scores = _inner_products(weights, self.vectors[rows])
            self.scored += scores.size
            scores[query_ids[active, None] == self.ids[rows]] = NO_SCORE
            best_ids[active], best_scores[active] = _merge_top_k(
                best_ids[active], best_scores[active], self.ids[rows], scores
            )

            frontier = np.take_along_axis(
                self.vectors, np.stack([highest[-1], lowest[-1]]), axis=0
            ).reshape(1, -1)
            upper_bound = _inner_products(
                np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)]), frontier
            )[:, 0]
            # Continue on equality: a vector that ties the kth score could still win the tie-break on id.
            active = active[upper_bound >= best_scores[active, -1]]
            depth = next_depth
        return best_ids, best_scores


def _assign_hash_blocks(df: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    deduplicated = materialize(
        by_id.agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector")),
        "vectors",
    )
    n_blocks = max(1, math.ceil(deduplicated.count() / rows_per_block))
    return (
        deduplicated.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    vectors = pa.concat_arrays(
        [block["vector"].combine_chunks(), shard["vector"].combine_chunks()]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()

    query_ids = block["vec_id"].to_numpy()
    index = SortedLists(shard["vec_id"].to_numpy(), matrix[len(block) :])
    batches = np.array_split(np.arange(len(block)), len(block) // QUERY_BATCH_SIZE + 1)
    ids, scores = map(
        np.vstack,
        zip(*(index.search(query_ids[batch], matrix[batch], k) for batch in batches)),
    )
    results = pa.table(
        {
            "query_id": np.repeat(query_ids, k),
            "vec_id": ids.ravel(),
            "score": scores.ravel(),
        }
    )
    return results.filter(scores.ravel() != NO_SCORE)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if no rounding can occur and arbitrary-precision ints otherwise."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    if (
        np.abs(left_floats).sum(axis=1).max(initial=0)
        * np.abs(right_floats).max(initial=0)
        < 2**52
    ):
        return (left_floats @ right_floats.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into the running top k. ``ids`` must be ascending, and ``scores`` is modified in place."""
    query_indices = np.arange(len(best_scores))
    k = best_scores.shape[1]
    for _ in range(min(k, len(ids))):
        max_indices = scores.argmax(axis=1)
        best_ids = np.column_stack([best_ids, ids[max_indices]])
        best_scores = np.column_stack([best_scores, scores[query_indices, max_indices]])
        scores[query_indices, max_indices] = NO_SCORE
    order = np.lexsort((best_ids, ~best_scores))[:, :k]
    return np.take_along_axis(best_ids, order, axis=1), np.take_along_axis(
        best_scores, order, axis=1
    )
