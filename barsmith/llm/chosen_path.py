"""Find candidate pairs of similar documents using a forest of chosen-path trees over their MinHash sketches.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A tree's
root splits the corpus by one MinHash token. A node that is still large samples two random sets of tokens and
splits by each, sized so that a similar pair is expected to collide in at least one child. A small node compares
its sketches pairwise. Splitting would never separate near-duplicates, so in a node dominated by them, members
close to a pivot are linked to it and removed from the tree. Similar documents collide in most roots, so a document
that is a singleton in too many is excluded from every tree. This prevents a common passage from propagating every
document that contains it down all branches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.distribution import broadcast_if_small
from barsmith.llm.components import local_connected_components
from barsmith.llm.steps import stored, union_all
from barsmith.llm.tasks import from_binary, map_batches
from barsmith.sources.folders import materialize

SIGNATURE_TOKENS = 128
TOKEN = np.dtype("<u2")
BRANCHES = 2


@dataclass(frozen=True)
class Forest:
    """Parameters for ``trees`` trees with at most ``depth`` splits below the root, each on ``tokens_per_split`` tokens."""

    trees: int
    depth: int
    tokens_per_split: int
    leaf_size: int
    min_agreement: int
    min_shared_roots: int = 0

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, n_docs: int, leaf_size: int
    ) -> Forest:
        """Return the smallest forest that finds a pair at ``similarity`` with probability ``recall``, even at full depth.

        The depth is enough to separate documents that share half their shingles into leaves. The false negative
        budget is divided equally between the trees and the signature comparison. All trees split on tokens of the
        same signature, so they are independent only conditional on signature agreement, and their miss rate is
        averaged over the agreement levels that pass. The remaining budget bounds the probability that the pair
        shares fewer than ``min_shared_roots`` roots.
        """
        miss_budget, similarity = (1 - recall) / 2, min(similarity, 0.95)
        tokens_per_split = max(1, int(math.log(1 / BRANCHES, similarity)))
        depth = max(
            1, math.ceil(math.log2(max(n_docs / leaf_size, 1)) / tokens_per_split)
        )
        pmf = _agreement_probabilities(SIGNATURE_TOKENS, similarity)
        min_agreement = sum(miss_prob <= miss_budget for miss_prob in accumulate(pmf))
        agreement = np.arange(min_agreement, SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        collision_prob = 1.0
        for _ in range(depth):
            collision_prob = (
                1 - (1 - agreement**tokens_per_split * collision_prob) ** BRANCHES
            )
        tree_miss_prob = 1 - similarity * collision_prob
        n_trees = next(
            n
            for n in count(1)
            if np.dot(pmf[min_agreement:], tree_miss_prob**n) <= miss_budget
        )
        slack = (
            2 * miss_budget
            - sum(pmf[:min_agreement])
            - np.dot(pmf[min_agreement:], tree_miss_prob**n_trees)
        )
        min_shared_roots = sum(
            miss_prob <= float(slack)
            for miss_prob in accumulate(_agreement_probabilities(n_trees, similarity))
        )
        return cls(
            n_trees, depth, tokens_per_split, leaf_size, min_agreement, min_shared_roots
        )


def _agreement_probabilities(n_tokens: int, similarity: float) -> list[float]:
    """Return the binomial probabilities that a pair at ``similarity`` matches on 0, 1, ..., ``n_tokens`` tokens."""
    pmf = np.ones(1)
    for _ in range(n_tokens):
        pmf = np.convolve(pmf, [1 - similarity, similarity])
    return pmf.tolist()


@stored
def candidate_links(sketches: DataFrame, forest: Forest) -> DataFrame:
    """Return edges ``(doc_id, other_id)`` that connect every pair the forest finds, at most one per node and member.

    ``sketches`` has ``doc_id``, one token per tree in ``roots``, and a ``signature`` of additional tokens.
    """
    members = sketches.select("doc_id", F.explode("roots").alias("node"))
    with_counts = _drop_singleton_nodes(members, forest).withColumn(
        "shared", F.count("*").over(Window.partitionBy("doc_id"))
    )
    eligible_members = with_counts.filter(
        F.col("shared") >= forest.min_shared_roots
    ).drop("shared")
    roots = eligible_members.join(sketches.select("doc_id", "signature"), "doc_id")
    levels, links = [materialize(roots, "roots")], []
    while (
        len(levels) <= forest.depth
        and not (non_leaf_members := levels[-1].filter("NOT is_leaf")).isEmpty()
    ):
        pivot_links, remaining = _collapse_dense_nodes(
            non_leaf_members, forest, len(levels)
        )
        links.append(pivot_links)
        children = materialize(_children(remaining, forest), "children")
        levels.append(materialize(_drop_singleton_nodes(children, forest), "nodes"))
    # If a node is still too large at maximum depth, link all its members without comparing them.
    links.append(
        levels[-1].filter("NOT is_leaf").selectExpr("doc_id", "first_id AS other_id")
    )

    leaves = union_all(levels).filter("is_leaf").repartition("node").groupBy("node")
    leaves = leaves.agg(
        F.collect_list(F.struct("doc_id", "signature")).alias("members")
    )
    compare = partial(_compare_leaves, min_agreement=forest.min_agreement)
    return union_all(
        [map_batches(leaves, compare, "doc_id bigint, other_id bigint"), *links]
    )


def _drop_singleton_nodes(members: DataFrame, forest: Forest) -> DataFrame:
    """Drop single-member nodes and add each node's ``first_id`` and ``is_leaf`` flag to the remaining members."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first_id")
    )
    shared_nodes = nodes.filter("size > 1").select(
        "node", "first_id", (F.col("size") <= forest.leaf_size).alias("is_leaf")
    )
    # Materialize before the join; otherwise Spark cannot split the skewed partitions of large nodes.
    return members.join(materialize(shared_nodes, "shared"), "node")


def _collapse_dense_nodes(
    members: DataFrame, forest: Forest, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to the pivots of dense nodes, and the members that continue to the next level.

    A node is dense if two sampled members are within two standard deviations of passing the leaf comparison,
    since such members would be connected by chance anyway. One of the two becomes the pivot, and members near it
    are removed from the tree. No pair is lost: by the triangle inequality, any document that could match a removed
    member is close enough to be linked to the pivot too. All nodes at a level use the same sampling seed, so a group
    of near-duplicates gets the same few pivots, and therefore the same edges, regardless of the number of trees.
    """
    match_radius = SIGNATURE_TOKENS - forest.min_agreement
    dense_radius = match_radius + math.isqrt(SIGNATURE_TOKENS)
    sample_key = F.xxhash64(F.lit(level), "doc_id")
    samples = members.groupBy("node").agg(
        F.min_by(F.struct("doc_id", "signature"), sample_key).alias("pivot"),
        F.max_by("signature", sample_key).alias("other"),
    )
    pivots = materialize(
        samples.filter(
            _hamming_distance("pivot.signature", "other") <= dense_radius
        ).drop("other"),
        "pivots",
    )
    distance = F.when(
        F.col("pivot").isNotNull(), _hamming_distance("signature", "pivot.signature")
    ).alias("distance")
    with_distance = members.join(broadcast_if_small(pivots), "node", "left").select(
        "doc_id", "signature", "node", distance, F.col("pivot.doc_id").alias("other_id")
    )
    with_distance = materialize(with_distance, "measured")
    links = with_distance.filter(
        F.col("distance") <= dense_radius + match_radius
    ).select("doc_id", "other_id")
    return links, with_distance.filter(
        F.col("distance").isNull() | (F.col("distance") > dense_radius)
    )


def _token(signature: Column | str, index: Column) -> Column:
    return F.substring(
        signature, (index * TOKEN.itemsize + 1).cast("int"), TOKEN.itemsize
    )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    """Count the token positions at which two signatures differ."""
    indices = F.sequence(F.lit(0), F.lit(SIGNATURE_TOKENS - 1))
    return F.size(
        F.filter(
            indices, lambda index: _token(left_col, index) != _token(right_col, index)
        )
    )


def _children(members: DataFrame, forest: Forest) -> DataFrame:
    """Assign members to child nodes. A node's id is the hash of its path, which also seeds its token sampling."""

    def hash_child_path(branch: int) -> Column:
        index_hashes = (
            F.xxhash64("node", F.lit(branch), F.lit(i))
            for i in range(forest.tokens_per_split)
        )
        tokens = (
            _token(F.col("signature"), F.pmod(index_hash, F.lit(SIGNATURE_TOKENS)))
            for index_hash in index_hashes
        )
        return F.xxhash64("node", F.lit(branch), *tokens)

    return members.select(
        "doc_id",
        "signature",
        F.explode(F.array(*map(hash_child_path, range(BRANCHES)))).alias("node"),
    )


def _compare_leaves(leaves: pa.RecordBatch, min_agreement: int) -> pa.RecordBatch:
    """Compare signatures pairwise within each leaf, and return a minimal set of edges connecting the matches."""
    members = leaves["members"].flatten()
    sizes = leaves["members"].value_lengths().to_numpy()
    signatures = from_binary(members.field("signature"), TOKEN)[0].reshape(
        -1, SIGNATURE_TOKENS
    )
    doc_ids, doc_indices = np.unique(
        members.field("doc_id").to_numpy(), return_inverse=True
    )
    n_following = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, sizes.max(initial=0)):
        rows = np.flatnonzero(n_following >= offset)
        rows = rows[
            np.count_nonzero(signatures[rows] == signatures[rows + offset], axis=1)
            >= min_agreement
        ]
        pairs.append(doc_indices[np.stack([rows, rows + offset])])
    root_ids = doc_ids[local_connected_components(len(doc_ids), *np.hstack(pairs))]
    return pa.record_batch({"doc_id": doc_ids, "other_id": root_ids}).filter(
        doc_ids != root_ids
    )
