"""Pack tokenized documents into sequences of bounded length using bulk-synchronous best-fit bin packing.

Each pass opens as many new sequences as a lower bound requires, range-sorts the pending pieces together with the
gaps (remaining capacity) of the open sequences, and assigns each piece to the tightest gap not taken by a longer
piece. The gaps are then updated, and unassigned pieces carry over to the next pass. Packing uses only the piece
lengths, never the token ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.steps import (
    with_range_blocks,
    stored,
    union_all,
    with_exclusive_prefix_sum,
)
from barsmith.llm.tables import select_texts
from barsmith.llm.tasks import map_texts, lengths_to_offsets, to_binary
from barsmith.llm.tokenizing import TokenizerFile, load_tokenizer
from barsmith.sources.folders import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 4096,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per piece with the ``PIECE_SCHEMA`` columns, ``sequence_id`` and ``offset`` in the sequence.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are
    split, into full-length pieces and a remainder. ``start`` is the piece's token offset within its document.
    ``with_ids`` adds the ``ids`` column required by ``assemble_sequences``: the token ids checksummed by
    ``ids_crc32``, as little-endian 32-bit integers.

    A null or empty text is encoded as just ``end_id``. Every row is packed regardless of its id, including
    duplicates. Length ties are broken by id, so the result is deterministic. Other columns are ignored, and empty
    input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    split_batch = partial(
        _split_into_pieces,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=capacity,
        with_ids=with_ids,
    )
    pieces = map_texts(
        select_texts(docs),
        split_batch,
        f"{PIECE_SCHEMA}, ids binary" if with_ids else PIECE_SCHEMA,
    )
    key = F.struct(
        "doc_id", "piece", "ids_crc32", F.monotonically_increasing_id().alias("row_no")
    )
    keyed = materialize(pieces.withColumn("key", key), "pieces")
    return keyed.join(best_fit(keyed.select("key", "length"), capacity), "key").drop(
        "key"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces packed ``with_ids`` into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.offset AS offsets"),
    )


@stored
def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack items into sequences and return each item's ``key``, ``sequence_id`` and ``offset``.

    Each item must have a unique ``key`` and a ``length`` between 1 and ``capacity``.
    """
    spark = items.sparkSession
    pending = items.select("key", "length")
    gaps = spark.range(0).selectExpr("id AS sequence_id", "id AS gap")
    placements = [
        pending.limit(0).selectExpr("key", "0L AS sequence_id", "0L AS offset")
    ]
    n_sequences = 0
    while (histogram := _SizeHistogram.take(pending, gaps, capacity)).pieces.any():
        n_new = histogram.sequences_missing()
        new_gaps = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            "id AS sequence_id", f"{capacity}L AS gap"
        )
        n_sequences += n_new
        slots = _gaps_to_slots(gaps.unionByName(new_gaps), histogram, n_new)
        result = materialize(
            _with_offsets(_match_pieces_to_slots(pending, slots), capacity), "pass"
        )
        placements.append(
            result.filter("key IS NOT NULL AND slot IS NOT NULL").select(
                "key", "sequence_id", "offset"
            )
        )
        pending = result.filter("slot IS NULL").select("key", "length")
        gaps = result.filter("slot = 1 AND gap > 0").select("sequence_id", "gap")
    return union_all(placements)


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of pending ``pieces`` and open ``gaps``, indexed by size from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def take(cls, pending: DataFrame, gaps: DataFrame, capacity: int) -> _SizeHistogram:
        sizes = pending.selectExpr("0 AS kind", "length AS size").union(
            gaps.selectExpr("1", "gap")
        )
        counts = np.zeros((2, capacity + 1), np.int64)
        for kind, size, count in sizes.groupBy("kind", "size").count().collect():
            if size is None or not 1 <= size <= capacity:
                raise ValueError(
                    f"cannot pack an item of length {size} into sequences of {capacity}"
                )
            counts[kind, size] = count
        return cls(*counts)

    def sequences_missing(self) -> int:
        """Return a lower bound on the number of additional sequences needed.

        For every length, the pieces at least that long need enough total token capacity and one slot each.
        """
        capacity = len(self.pieces) - 1
        sizes = np.arange(len(self.pieces))
        pieces, gaps, excess = (
            np.cumsum(counts[::-1])[::-1]
            for counts in (self.pieces, self.gaps, sizes * (self.pieces - self.gaps))
        )
        lengths = np.flatnonzero(self.pieces)
        available_slots = np.array([gaps[length::length].sum() for length in lengths])
        token_bounds = -(-excess[lengths] // capacity)
        slot_bounds = -((available_slots - pieces[lengths]) // (capacity // lengths))
        return int(max(0, token_bounds.max(), slot_bounds.max()))


def _gaps_to_slots(gaps: DataFrame, histogram: _SizeHistogram, n_new: int) -> DataFrame:
    """Convert each usable gap to one slot, or split it into several if each still fits the longest pending piece.

    Splitting lets a sequence fill up with short pieces in a few passes instead of one pass per piece.
    """
    shortest, longest = np.flatnonzero(histogram.pieces)[[0, -1]]
    max_slots = -(
        -histogram.pieces.sum() // max(1, histogram.gaps[2 * longest :].sum() + n_new)
    )
    n_slots = f"greatest(1, least(gap DIV {longest}, {max_slots}))"
    usable_gaps = gaps.filter(f"gap >= {shortest}")
    return usable_gaps.selectExpr(
        "*", f"gap DIV {n_slots} AS size", f"explode(sequence(1, {n_slots})) AS slot"
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return every slot with the ``key`` and ``length`` of its assigned piece, if any, plus all unmatched pieces.

    In descending size order, this reduces to parenthesis matching: each piece takes the most recent free slot,
    which is the tightest fit, and competing pieces are assigned in rank order. A prefix sum gives the nesting
    level. A slot and its piece are adjacent within their level, which has at most two rows per size.
    """
    entries = pending.withColumn("size", F.col("length")).unionByName(
        slots, allowMissingColumns=True
    )
    is_piece = F.col("slot").isNull()
    sort_keys = [F.desc("size"), is_piece, "sequence_id", "slot", "key"]
    with_levels = with_exclusive_prefix_sum(
        with_range_blocks(entries, sort_keys),
        "level",
        F.when(is_piece, -1).otherwise(1),
        sort_keys,
    )
    with_levels = with_levels.withColumn("level", F.col("level") - is_piece.cast("int"))
    window = Window.partitionBy("level").orderBy(*sort_keys[:2])
    piece_cols = {
        name: F.when(is_piece, F.col(name)).otherwise(F.lead(name).over(window))
        for name in ("key", "length")
    }
    matched = with_levels.withColumns(
        {**piece_cols, "served": is_piece & F.lag("slot").over(window).isNotNull()}
    )
    return matched.filter("NOT served")


def _with_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    # Unmatched pieces have distinct negative levels, so each gets its own window partition.
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", "level"))
    length = F.coalesce("length", F.lit(0))
    offset = (
        capacity
        - F.col("gap")
        + F.sum(length).over(sequence_window.orderBy("slot"))
        - length
    )
    gap = F.col("gap") - F.sum(length).over(sequence_window)
    return matched.select(
        "key", "length", "sequence_id", "slot", offset.alias("offset"), gap.alias("gap")
    )


def _split_into_pieces(
    texts: pa.RecordBatch,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
    with_ids: bool,
) -> pa.RecordBatch:
    ids, offsets = load_tokenizer(tokenizer).encode(texts["text"], end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
    pieces = pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids_crc32": pa.array(
                [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
                pa.int64(),
            ),
        }
    )
    return pieces.append_column("ids", to_binary(ids, bounds)) if with_ids else pieces
