"""Cluster near-duplicate documents by word shingle similarity and keep one document per cluster.

1. Sketch each shingle set in a single pass over the texts. Deduplicate identical sets to one representative.
2. Use a chosen-path forest to link potentially similar representatives into candidate groups.
3. Build full shingle sets for the candidates only and compare them in tiles of bounded size. Each tile emits
   one link per document rather than every similar pair.
4. Compute the connected components of the verified links to get the clusters.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.distribution import broadcast_if_small, repartition_across_cores
from barsmith.llm.chosen_path import SIGNATURE_TOKENS, TOKEN, Forest, candidate_links
from barsmith.llm.components import connected_components, local_connected_components
from barsmith.llm.shingles import ShingleSets
from barsmith.llm.steps import stored
from barsmith.llm.tables import nest_rows, select_texts
from barsmith.llm.tasks import from_binary, map_texts, to_binary
from barsmith.sources.folders import materialize

# A document uses one unit of block capacity per this many shingles, with a minimum of one unit.
SHINGLES_PER_PLACE = 1024


@stored
def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 64,
    block_size: int = 256,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` (true for
    the document with that id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``. Every link
    is verified against the full sets, stored as 64-bit hashes. A pair exactly at the threshold is detected with
    probability ``recall``, and more similar pairs with higher probability. ``leaf_size`` and ``block_size`` only
    control the trade-off between shuffle volume and task size.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or has no words is
    never linked. Texts are never truncated. Rows that share a ``doc_id`` are treated as one document, which can
    match on any of its texts and reports the largest shingle count. Rows with a null id are excluded, other
    columns are ignored, and empty input produces empty output.
    """
    if not (0.5 <= similarity <= 1 and 0 < recall < 1):
        raise ValueError("similarity must lie in [0.5, 1] and recall in (0, 1)")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    forest = Forest.for_recall(similarity, recall, texts.count(), leaf_size)
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, roots array<bigint>, signature binary"
    sketches = materialize(
        map_texts(
            texts,
            partial(_compute_sketches, width=shingle_words, forest=forest),
            schema,
        ),
        "sketches",
    )

    non_empty = sketches.filter("n_shingles > 0")
    exact_links = _exact_copies(non_empty)
    distinct = non_empty.join(
        broadcast_if_small(exact_links), ["doc_id", "fingerprint"], "left_anti"
    )
    groups = connected_components(candidate_links(distinct, forest)).withColumnRenamed(
        "component_id", "group"
    )
    candidates = texts.join(broadcast_if_small(groups), "doc_id")
    verified_links = _confirmed_links(
        candidates, shingle_words, Fraction(similarity).limit_denominator(), block_size
    )

    components = connected_components(
        verified_links.unionByName(exact_links.drop("fingerprint"))
    )
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    clusters = sizes.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, plus rows with a null ``doc_id``, preserving all columns."""
    duplicate_ids = near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    return (
        nest_rows(docs, "doc_id")
        .join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_sketches(
    texts: pa.RecordBatch, width: int, forest: Forest
) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(texts["text"], width)
    row_offsets = np.arange(len(texts) + 1)
    roots = shingle_sets.minhashes(forest.trees, np.uint64, seed=1).view(np.int64)
    signatures = shingle_sets.minhashes(SIGNATURE_TOKENS, np.uint32, seed=2).astype(
        TOKEN
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_shingles": shingle_sets.sizes,
            "fingerprint": pa.array(shingle_sets.fingerprints(), pa.binary()),
            "roots": pa.ListArray.from_arrays(
                row_offsets * forest.trees, roots.ravel()
            ),
            "signature": to_binary(signatures.ravel(), row_offsets * SIGNATURE_TOKENS),
        }
    )


@stored
def _exact_copies(sketches: DataFrame) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with an identical shingle set, excluding self-links."""
    by_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("copies")
    )
    representatives = materialize(
        by_fingerprint.filter("copies > 1").drop("copies"), "firsts"
    )
    return (
        sketches.select("doc_id", "fingerprint")
        .join(representatives, "fingerprint")
        .filter("doc_id != other_id")
    )


@stored
def _confirmed_links(
    candidates: DataFrame, width: int, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return links that connect exactly the similar documents within each candidate ``group``.

    Each group is split into blocks, and every block is compared with the first. This fully resolves groups of up
    to two blocks, and connects most of a large group of near duplicates into a core in linear time. Pairs within
    the core are already connected, so only documents outside it are then compared with all the others.
    """
    schema = "doc_id bigint, group bigint, n_shingles bigint, shingles binary"
    members = materialize(
        map_texts(candidates, partial(_compute_shingle_sets, width=width), schema),
        "sets",
    )
    block_fraction = (
        F.greatest(F.col("n_shingles") / SHINGLES_PER_PLACE, F.lit(1.0)) / block_size
    )

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), n_blocks)

    layout = materialize(
        members.groupBy("group").agg(F.ceil(F.sum(block_fraction)).alias("blocks")),
        "layout",
    )
    blocked = members.join(broadcast_if_small(layout), "group")
    blocked = blocked.withColumns(
        {"block": hash_to_block(F.col("blocks")), "leading": F.lit(1)}
    )
    first_pass_links = materialize(_link_block_pairs(blocked, threshold), "first-links")
    large_groups = layout.filter("blocks > 2").select("group")
    if large_groups.isEmpty():
        return first_pass_links.drop("group")

    large_groups = broadcast_if_small(large_groups)
    core = _largest_star(first_pass_links.join(large_groups, "group")).withColumn(
        "in_core", F.lit(True)
    )
    members = materialize(
        members.join(large_groups, "group").join(core, "doc_id", "left"), "large-groups"
    )
    non_core = F.col("in_core").isNull()
    leading, trailing = (
        F.ceil(F.sum(F.when(mask, block_fraction).otherwise(0)))
        for mask in (non_core, ~non_core)
    )
    layout = members.groupBy("group").agg(
        leading.alias("leading"), (leading + trailing).alias("blocks")
    )
    core_block = F.col("leading") + hash_to_block(F.col("blocks") - F.col("leading"))
    blocked = members.join(
        broadcast_if_small(materialize(layout.filter("leading > 0"), "layout")), "group"
    )
    blocked = blocked.withColumn(
        "block", F.when(non_core, hash_to_block(F.col("leading"))).otherwise(core_block)
    )
    return first_pass_links.unionByName(_link_block_pairs(blocked, threshold)).drop(
        "group"
    )


def _largest_star(links: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of every document linked to the document with the highest in-degree in its group."""
    degrees = links.groupBy("group", "other_id").count()
    hubs = degrees.groupBy("group").agg(
        F.max(F.struct("count", "other_id")).other_id.alias("other_id")
    )
    return (
        links.join(broadcast_if_small(materialize(hubs, "hubs")), ["group", "other_id"])
        .select("doc_id")
        .distinct()
    )


def _link_block_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Link similar documents by comparing each of a group's ``leading`` blocks with all of its ``blocks``."""
    n_partners = F.when(F.col("block") < F.col("leading"), F.col("blocks")).otherwise(
        F.col("leading")
    )
    tiles = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        F.struct(
            "group", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        *("group", "block", "doc_id", "shingles"),
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        shingle_sets = ShingleSets(
            *from_binary(tile["shingles"].combine_chunks(), np.uint64)
        )
        intersection_sizes = shingle_sets.overlaps()
        union_sizes = (
            shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection_sizes
        )
        similar_pairs = np.nonzero(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        roots = tile["doc_id"].take(
            local_connected_components(len(tile), *similar_pairs)
        )
        return pa.table(
            {"group": tile["group"], "doc_id": tile["doc_id"], "other_id": roots}
        )

    return (
        repartition_across_cores(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(link_tile, "group bigint, doc_id bigint, other_id bigint")
    )


def _compute_shingle_sets(texts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(texts["text"], width)
    columns = {
        "n_shingles": shingle_sets.sizes,
        "shingles": to_binary(shingle_sets.hashes, shingle_sets.offsets),
    }
    return pa.record_batch(
        {"doc_id": texts["doc_id"], "group": texts["group"], **columns}
    )
