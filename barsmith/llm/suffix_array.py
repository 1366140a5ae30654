"""Build a suffix array and longest common prefix (LCP) array over many sequences using only DataFrame operations.

The symbols table has one row per ``sequence`` and ``position``, with these columns:

- ``symbol``: the number of rows in the table with a smaller symbol.
- ``copies``: the number of rows with the same symbol.
- ``length``: the number of symbols in the suffix starting at this row. Its positions are consecutive.

Identical suffixes share one array entry, so any number of duplicates is reduced by map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from barsmith.llm.steps import (
    BLOCKS_PER_PARTITION,
    block_count,
    stored,
    union_all,
    with_exclusive_prefix_sum,
)
from barsmith.sources.folders import materialize


def place() -> Column:
    """Return a suffix's start location as a struct that sorts by sequence, then position."""
    return F.struct("sequence", "position")


def ranks_per_block(symbols: DataFrame) -> int:
    """Return the width of each rank range assigned to a task."""
    return symbols.count() // block_count(symbols.sparkSession) + 1


@stored
def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Add ``rank``, the number of smaller suffixes, by prefix doubling (Manber and Myers, 1993).

    Each iteration sorts suffixes still tied on their first ``width`` symbols by the rank ``width`` positions
    ahead. Sequences without ties skip later iterations. ``split_at`` is the width at which a suffix diverged
    from its predecessor: their common prefix has at least that many symbols, and fewer than twice as many.
    """
    sequence_window = Window.partitionBy("sequence")
    block_width = ranks_per_block(symbols)
    active_df = symbols.withColumns(
        {"rank": F.col("symbol"), "split_at": F.lit(0), "tied": F.col("copies")}
    )
    finished_dfs, width = [], 1
    while True:
        next_rank = F.when(
            F.col("length") > width,
            F.lead("rank", width).over(sequence_window.orderBy("position")),
        )
        pairs_df = active_df.withColumns(
            {
                "next_rank": next_rank.otherwise(-1),
                "needed": F.max("tied").over(sequence_window) > 1,
            }
        )
        tie_metrics = Observation()
        pairs_df = materialize(
            pairs_df.observe(tie_metrics, F.max("tied").alias("largest")), "suffixes"
        )
        finished_dfs.append(pairs_df.filter("NOT needed"))
        max_tie_size = tie_metrics.get["largest"] or 0
        skew_threshold = BLOCKS_PER_PARTITION * block_width
        if max_tie_size <= 1:
            return union_all(finished_dfs).select(*symbols.columns, "rank", "split_at")
        ordered_dfs = [
            _order_small_ties(pairs_df.filter(F.col("tied").between(2, skew_threshold)))
        ]
        if max_tie_size > skew_threshold:
            ordered_dfs.append(
                _order_large_ties(
                    pairs_df.filter(F.col("tied") > skew_threshold), block_width
                )
            )
        next_dfs = [
            *(_update_ranks(df, width) for df in ordered_dfs),
            pairs_df.filter("needed AND tied <= 1"),
        ]
        active_df = union_all(df.select(*active_df.columns) for df in next_dfs)
        width *= 2


def _order_small_ties(tied_df: DataFrame) -> DataFrame:
    """Add each suffix's offset in its tie group (``ahead``), and the count and max length for its rank pair."""
    tie_window = Window.partitionBy("rank").orderBy("next_rank")
    peer_window = tie_window.rangeBetween(Window.currentRow, Window.currentRow)
    return tied_df.withColumns(
        {
            "ahead": F.rank().over(tie_window) - 1,
            "copies": F.count("*").over(peer_window),
            "longest": F.max("length").over(peer_window),
        }
    )


def _order_large_ties(tied_df: DataFrame, block_width: int) -> DataFrame:
    """Like ``_order_small_ties``, but for skewed groups: pre-aggregate equal rank pairs, then prefix-sum by block."""
    pairs_df = tied_df.groupBy("rank", "next_rank").agg(
        F.count("*").alias("copies"), F.max("length").alias("longest")
    )
    pairs_df = pairs_df.withColumn("block", F.expr(f"next_rank DIV {block_width}"))
    pairs_df = with_exclusive_prefix_sum(
        pairs_df, "ahead", F.col("copies"), ["next_rank"], ["rank"]
    )
    return tied_df.drop("copies").join(pairs_df, ["rank", "next_rank"])


def _update_ranks(ordered_df: DataFrame, width: int) -> DataFrame:
    """Apply the rank offsets. Suffixes that match over their full length are identical and no longer ``tied``."""
    return ordered_df.withColumns(
        {
            "rank": F.col("rank") + F.col("ahead"),
            "split_at": F.when(F.col("ahead") > 0, width).otherwise(F.col("split_at")),
            "tied": F.when(F.col("longest") > 2 * width, F.col("copies")).otherwise(1),
        }
    )


@stored
def common_prefixes(suffixes: DataFrame) -> DataFrame:
    """Return the ``rank`` of each ``sort_suffixes`` entry and ``lcp``, its LCP length with the previous entry.

    If two adjacent suffixes stay adjacent after advancing one symbol, both matches end at the same position. Only
    the last pair in such a chain compares symbols, which takes O(n log n) comparisons instead of O(n * n)
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    pairs_df = materialize(_adjacent_suffixes(suffixes), "neighbours")
    probes_df = pairs_df.filter("ends_chain AND at_most > split_at").withColumn(
        "offset", F.explode(F.sequence("split_at", F.col("at_most") - 1))
    )
    probe_symbols_df = probes_df.selectExpr(
        "rank",
        "offset",
        "stack(2, sequence, position + offset, other.sequence, other.position + offset) AS (sequence, position)",
    ).join(suffixes.select("sequence", "position", "symbol"), ["sequence", "position"])
    compared_df = probe_symbols_df.groupBy("rank", "offset").agg(
        (F.min("symbol") != F.max("symbol")).alias("differs")
    )
    mismatches_df = (
        compared_df.filter("differs")
        .groupBy("rank")
        .agg(F.min("offset").alias("mismatch"))
    )

    match_end = F.when(
        F.col("ends_chain"), F.col("position") + F.coalesce("mismatch", "at_most")
    )
    reverse_window = Window.partitionBy("sequence").orderBy(F.desc("position"))
    lcp = F.last(match_end, ignorenulls=True).over(reverse_window) - F.col("position")
    return pairs_df.join(mismatches_df, "rank", "left").select("rank", lcp.alias("lcp"))


def _adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Pair the first occurrence of each suffix array entry with that of the previous entry (``other``)."""
    entries_df = suffixes.groupBy("rank").agg(
        F.count("*").alias("copies"),
        F.min(place()).alias("first"),
        F.max("split_at").alias("split_at"),
        F.max("length").alias("length"),
    )
    previous_df = entries_df.selectExpr(
        "rank + copies AS rank", "first AS other", "length AS other_length"
    )
    max_lcp = F.greatest(
        F.lit(0), F.least(2 * F.col("split_at") - 1, "length", "other_length")
    )
    joined_df = entries_df.join(previous_df, "rank", "left")
    pairs_df = joined_df.select(
        "rank", "first.*", "other", "split_at", max_lcp.alias("at_most")
    )

    def shift_pair(offset: int) -> Column:
        return F.struct(
            F.col("position") + offset,
            "other.sequence",
            F.col("other.position") + offset,
        )

    next_pair = F.lead(shift_pair(0)).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    return pairs_df.withColumn(
        "ends_chain", (F.col("split_at") == 0) | ~next_pair.eqNullSafe(shift_pair(1))
    )
