"""Evaluate document quality with two count-based heuristics and a classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.quality_model import QualityModel
from barsmith.llm.tables import nest_rows, text_or_empty, select_texts
from barsmith.llm.tasks import map_partitions, map_texts
from barsmith.llm.words import Words, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
VERDICT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 12 << 20
) -> QualityModel:
    """Train the classifier on the full text of documents whose ``quality`` in ``labels`` is 0 or 1.

    Training runs in a single task on at most ``max_rows`` documents and ``max_bytes`` of text, sampled
    deterministically by a hash of the id. An id with both labels is treated as low quality. Other label values,
    null ids and labels without a matching document are ignored. With no training data, the model predicts 0.5
    for every text.
    """
    texts = select_texts(docs)
    id_hash = F.xxhash64("doc_id")
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    sampled_labels = (
        doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_rows)
    )
    text_bytes = F.octet_length("text")
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(text_bytes <= max_bytes)
        .distinct()
        .repartition(1)
    )
    sample = sample.withColumn(
        "bytes", F.sum(text_bytes).over(Window.orderBy(id_hash, "text"))
    )
    fitted = map_partitions(
        sample.filter(F.col("bytes") <= max_bytes), _fit, "weights binary, bias double"
    ).collect()
    if not fitted:
        return QualityModel.fit(pa.array([], pa.string()), np.empty(0, bool))
    return QualityModel(np.frombuffer(fitted[0].weights), fitted[0].bias)


def evaluate_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the ``VERDICT_SCHEMA`` columns for every row in a single pass without a shuffle.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters matching ``SYMBOL_PATTERN``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    trigrams that occur more than once in the text. ``base_failed`` flags too few words or too many repeated words.
    A document is ``kept`` if it passes both heuristics and its ``probability`` of being high quality meets the
    threshold.

    A null text is treated as empty and fails. Texts are never truncated. Each row is evaluated independently
    regardless of its id, including duplicates. Other columns are ignored, and empty input produces empty output.
    """

    def evaluate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **_compute_verdicts(batch["text"], model, thresholds),
            }
        )

    return map_texts(select_texts(docs), evaluate_batch, VERDICT_SCHEMA)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving all columns. Does not shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["row"]).filter(
            _compute_verdicts(batch["text"], model, thresholds)["kept"]
        )

    nested = nest_rows(docs, text_or_empty().alias("text"))
    return map_texts(nested, filter_batch, nested.select("row").schema).select("row.*")


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        sample = pa.Table.from_batches(batches)
        model = QualityModel.fit(
            sample["text"].combine_chunks(), sample["good"].to_numpy()
        )
        yield pa.record_batch(
            {"weights": [model.weights.tobytes()], "bias": [model.bias]}
        )


def _compute_verdicts(
    texts: pa.Array, model: QualityModel, thresholds: Thresholds
) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.sum_by_text(vocab_values.to_numpy()[words.codes]).astype(np.int64)

    n_repeated = _count_repeated_words(words)
    probability = model.probabilities(words)
    failed = (words.counts < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), np.int64
        ),
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (probability >= thresholds.min_probability),
        "probability": probability,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams, using collision-free trigram ids built from the word codes."""
    codes = words.codes.astype(np.int64)
    vocab_size = len(words.vocabulary)
    bigrams = codes[:-2] * vocab_size + codes[1:-1]
    if vocab_size**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + codes[2:]
    starts_repeat = np.zeros(len(codes) + 2, bool)
    for start, end in zip(words.offsets, words.offsets[1:]):
        order = start + np.argsort(trigrams[start : max(start, end - 2)])
        duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
        starts_repeat[2 + order[duplicates]] = starts_repeat[
            2 + order[duplicates + 1]
        ] = True
    return words.sum_by_text(
        starts_repeat[2:] | starts_repeat[1:-1] | starts_repeat[:-2]
    ).astype(np.int64)
