"""Deduplicate repeated runs of lines using a suffix array. No Python runs on the executors.

A line is removed if it belongs to a run of consecutive lines that also starts earlier in the corpus, ordered by
``doc_id`` and then by line. A duplicate run containing a letter or digit is removed regardless of length or
frequency. Other runs need at least ``MIN_PUNCTUATION`` characters, so a lone ``}`` between unique lines is kept.
The first occurrence of every line is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.steps import (
    block_count,
    stored,
    with_running_max,
    with_exclusive_prefix_sum,
)
from barsmith.llm.suffix_array import (
    common_prefixes,
    place,
    ranks_per_block,
    sort_suffixes,
)
from barsmith.llm.tables import nest_rows, text_or_empty
from barsmith.sources.folders import materialize

MIN_PUNCTUATION = 40
LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(docs: DataFrame, min_chars: int | None = None) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, and ``removed_runs`` (the maximal runs removed) for every row.

    A run is ``(first_line, n_lines)``, zero-indexed in the original text. Lines are split on ``\\n`` and matched
    exactly, by a 128-bit hash. Blank lines are skipped when comparing runs, and removed only from inside a run.
    If ``min_chars`` is set, a duplicate run is removed if and only if it has at least that many characters,
    regardless of content.

    Null and empty texts are unchanged, a text with every line removed becomes empty, and long texts are never
    truncated. Rows with the same ``doc_id`` and ``text`` count as one document and get the same result. Different
    texts with the same id are ordered by hash, and a null id sorts first. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    cleaned = _remove_duplicate_runs(docs.select("doc_id", "text"), min_chars)
    return cleaned.select(
        "row.doc_id", "text", F.coalesce("runs", F.array()).alias("removed_runs")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int | None = None) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, keeping all columns and dropping rows that deduplication leaves blank."""
    cleaned = _remove_duplicate_runs(docs, min_chars).filter(
        F.col("runs").isNull() | _has_word(F.col("text"))
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_runs(docs: DataFrame, min_chars: int | None) -> DataFrame:
    if min_chars is not None and min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    # Use a shuffle hash join, built on the small runs table, to avoid sorting the texts.
    rows = nest_rows(docs, _document_key()).join(
        _later_runs(docs, min_chars).hint("shuffle_hash"), "sequence", "left"
    )
    rows = rows.withColumn(
        "lines", F.when(F.col("runs").isNotNull(), F.split("row.text", "\n"))
    )
    return rows.select(
        "row",
        "runs",
        F.coalesce(
            _join_remaining_lines(F.col("lines"), F.col("runs")), "row.text"
        ).alias("text"),
    )


def _has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE)) != ""


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest")
    ).alias("sequence")


def _join_remaining_lines(lines: Column, runs: Column) -> Column:
    starts = F.concat(
        F.array(F.lit(0)), F.transform(runs, lambda run: run.first_line + run.n_lines)
    )
    ends = F.concat(runs.first_line, F.array(F.size(lines)))
    remaining_slices = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(remaining_slices), "\n")


@stored
def _later_runs(docs: DataFrame, min_chars: int | None) -> DataFrame:
    suffixes = sort_suffixes(_repeated_lines(docs, min_chars))
    runs = suffixes.select(
        "sequence", "position", "line", "rank", F.explode_outer("depths").alias("depth")
    )
    first_occurrences = _find_first_occurrences(
        runs.filter("depth IS NOT NULL"),
        common_prefixes(suffixes),
        ranks_per_block(suffixes),
    )
    run_end = F.when(place() > F.col("first"), F.col("position") + F.col("depth"))

    doc_window = Window.partitionBy("sequence").orderBy("position")
    with_run_end = runs.join(first_occurrences, ["depth", "rank"], "left").withColumn(
        "reach", F.max(run_end).over(doc_window)
    )
    duplicates = with_run_end.filter("reach > position").withColumn(
        "run", F.col("position") - F.dense_rank().over(doc_window)
    )
    span = F.struct(
        F.min("line").alias("first_line"),
        (F.max("line") - F.min("line") + 1).alias("n_lines"),
    )
    spans = duplicates.groupBy("sequence", "run").agg(span.alias("span"))
    return spans.groupBy("sequence").agg(
        F.sort_array(F.collect_list("span")).alias("runs")
    )


@stored
def _repeated_lines(docs: DataFrame, min_chars: int | None) -> DataFrame:
    """Encode lines that occur more than once as symbols. Suffixes end at unique lines, which no duplicate run can span."""
    lines = materialize(_hash_lines(docs, min_chars), "lines")
    repeated = (
        lines.groupBy("hash", "check")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    repeated = repeated.withColumn(
        "block", F.pmod("hash", F.lit(block_count(docs.sparkSession)))
    )
    line_ids = with_exclusive_prefix_sum(
        materialize(repeated, "repeated"), "symbol", F.col("copies"), ["hash", "check"]
    )

    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy("sequence").orderBy("position")
    )
    symbols = lines.join(line_ids, ["hash", "check"]).withColumn("stretch", segment_id)
    symbols_with_depths = _with_depths(symbols, min_chars or MIN_PUNCTUATION)
    return symbols_with_depths.select(
        "sequence", "position", "line", "symbol", "copies", "length", "depths"
    )


def _counted_chars(line: Column, min_chars: int | None) -> Column:
    """Return a line's contribution to run length. Without ``min_chars``, any letter or digit meets the threshold."""
    if min_chars is None:
        return F.when(line.rlike(LETTER_OR_DIGIT), MIN_PUNCTUATION).otherwise(
            F.length(line)
        )
    return F.length(line)


def _hash_lines(docs: DataFrame, min_chars: int | None) -> DataFrame:
    """Hash each distinct document's non-blank lines. ``line`` indexes all lines and ``position`` only non-blank ones."""
    keyed = docs.select(_document_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = keyed.select("sequence", F.posexplode("lines").alias("line", "content"))
    hashed = lines.filter(_has_word(F.col("content"))).select(
        "sequence",
        "line",
        _counted_chars(F.col("content"), min_chars).alias("chars"),
        F.xxhash64("content").alias("hash"),
        F.xxhash64(F.lit(1), "content").alias("check"),
    )
    position = F.dense_rank().over(Window.partitionBy("sequence").orderBy("line"))
    return hashed.withColumn("position", position).distinct()


def _with_depths(symbols: DataFrame, min_chars: int) -> DataFrame:
    """Add each suffix's ``length`` and ``depths``, the prefix lengths to check for duplicates.

    These prefixes are the runs that reach ``min_chars`` but would fall short without their first line, or without
    their last. They cover every longer run, and there are at most two per line of the corpus.
    """
    segment_window = Window.partitionBy("sequence", "stretch")
    reverse_window = segment_window.orderBy(F.desc("position"))
    suffixes = symbols.withColumns(
        {
            "length": F.row_number().over(reverse_window),
            "chars_left": F.sum("chars").over(reverse_window),
        }
    )
    chars_window = segment_window.orderBy("chars_left")
    lines_needed = (
        F.count("*").over(chars_window.rangeBetween(1 - min_chars, 0)).cast("int")
    )
    suffixes = suffixes.withColumn(
        "fewest", lines_needed + (F.col("chars_left") < min_chars).cast("int")
    )
    max_depth = F.greatest("fewest", F.lag("fewest").over(chars_window))
    return suffixes.withColumn(
        "depths",
        F.when(F.col("fewest") <= F.col("length"), F.sequence("fewest", max_depth)),
    )


def _find_first_occurrences(
    runs: DataFrame, prefixes: DataFrame, block_size: int
) -> DataFrame:
    """For each ``rank`` and ``depth``, find the ``first`` corpus position among suffixes sharing ``depth`` leading lines."""
    entries = (
        runs.groupBy("depth", "rank")
        .agg(F.min(place()).alias("first"))
        .join(prefixes, "rank")
    )
    entries = materialize(
        entries.withColumn("block", F.expr(f"rank DIV {block_size}")), "entries"
    )
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    entries = materialize(
        with_running_max(entries, "interval", interval_start, ["rank"], ["depth"]),
        "intervals",
    )
    # Materialize before the join; otherwise Spark cannot split the skewed partitions of large intervals.
    first_occurrences = materialize(
        entries.groupBy("depth", "interval").agg(F.min("first").alias("first")),
        "firsts",
    )
    return (
        entries.select("depth", "interval", "rank")
        .join(first_occurrences, ["depth", "interval"])
        .drop("interval")
    )
