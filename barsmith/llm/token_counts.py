"""Count tokens per document without materializing its token ids.

Each distinct pre-token in the corpus is encoded once to get its piece count. A document's token count is the sum
of frequency times piece count over its distinct pre-tokens. The join between documents and piece counts is split
by frequency to handle skew. Common pre-tokens, which are the hot keys and most of the rows, are broadcast with
their piece counts for a map-side join. Frequencies of rare pre-tokens are shuffled to the task that encodes them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.steps import stored
from barsmith.llm.tables import select_texts
from barsmith.llm.tasks import map_batches, map_texts
from barsmith.llm.tokenizing import TokenizerFile, load_tokenizer

MAX_BROADCAST_PRE_TOKEN_BYTES = 48


def count_tokens(
    docs_df: DataFrame, tokenizer: TokenizerFile, max_broadcast_rows: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    At most ``max_broadcast_rows`` pre-tokens of up to ``MAX_BROADCAST_PRE_TOKEN_BYTES`` each are broadcast; this
    does not affect the counts. Null text is treated as empty, and long texts are never truncated. Rows with the
    same id, including null, are summed as one document. Other columns are ignored. Empty input gives empty output.
    """
    texts = select_texts(docs_df)
    common = _common_pre_tokens(texts, tokenizer, max_broadcast_rows).toArrow()
    schema = "doc_id bigint, pre_token string, amount int, n_bytes int"
    terms = map_texts(
        texts, partial(_count_common_tokens, tokenizer=tokenizer, common=common), schema
    )
    # Salt null pre-tokens by document to avoid skew. The rebalance hint splits any partition that is still too large.
    salted_df = terms.withColumn(
        "salt", F.when(F.col("pre_token").isNull(), F.col("doc_id"))
    )
    rebalanced_df = (
        salted_df.hint("rebalance", "pre_token", "salt")
        .drop("salt")
        .sortWithinPartitions("pre_token")
    )
    counts_df = map_batches(
        rebalanced_df,
        partial(_count_rare_tokens, tokenizer=tokenizer),
        "doc_id bigint, n_bytes int, n bigint",
    )
    return counts_df.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")
    )


@stored
def _common_pre_tokens(
    texts: DataFrame, tokenizer: TokenizerFile, count: int
) -> DataFrame:
    """Return the ``count`` short pre-tokens that repeat most often within corpus slices, with their piece counts."""

    def count_pre_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = load_tokenizer(tokenizer).pre_tokens(batch["text"])
        freqs = np.bincount(words.codes)
        is_short = (
            pc.binary_length(words.vocabulary).to_numpy()
            <= MAX_BROADCAST_PRE_TOKEN_BYTES
        )
        return pa.record_batch({"pre_token": words.vocabulary, "times": freqs}).filter(
            is_short & (freqs > 1)
        )

    def add_piece_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "pieces", _count_pieces(batch["pre_token"], tokenizer)
        )

    freqs_df = (
        map_texts(texts, count_pre_tokens, "pre_token string, times bigint")
        .groupBy("pre_token")
        .sum("times")
    )
    top_df = (
        freqs_df.orderBy(F.desc("sum(times)"), "pre_token")
        .limit(count)
        .select("pre_token")
    )
    return map_batches(top_df, add_piece_counts, "pre_token string, pieces bigint")


def _count_pieces(pre_tokens: pa.Array, tokenizer: TokenizerFile) -> pa.Array:
    return pa.array(
        load_tokenizer(tokenizer).piece_counts(
            list(pre_tokens.to_numpy(zero_copy_only=False))
        ),
        pa.int64(),
    )


def _count_common_tokens(
    texts: pa.RecordBatch, tokenizer: TokenizerFile, common: pa.Table
) -> pa.RecordBatch:
    """For each text, emit one token count row for its common pre-tokens and one frequency row per rare pre-token."""
    words = load_tokenizer(tokenizer).pre_tokens(texts["text"])
    common_indices = pc.index_in(words.vocabulary, common["pre_token"])
    common_counts = words.sum_by_text(
        common["pieces"].take(common_indices).fill_null(0).to_numpy()[words.codes]
    )
    is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
    pairs, freqs = np.unique(
        words.owners[is_rare] << 32 | words.codes[is_rare], return_counts=True
    )
    return pa.record_batch(
        {
            "doc_id": pa.concat_arrays(
                [texts["doc_id"], texts["doc_id"].take(pairs >> 32)]
            ),
            "pre_token": pa.concat_arrays(
                [
                    pa.nulls(len(texts), pa.string()),
                    words.vocabulary.take(pairs % 2**32),
                ]
            ),
            "amount": np.concatenate([common_counts, freqs]).astype(np.int32),
            "n_bytes": pa.concat_arrays(
                [pc.binary_length(texts["text"]), pa.nulls(len(pairs), pa.int32())]
            ),
        }
    )


def _count_rare_tokens(
    terms: pa.RecordBatch, tokenizer: TokenizerFile
) -> pa.RecordBatch:
    dict_encoded = terms["pre_token"].dictionary_encode()
    piece_counts = (
        _count_pieces(dict_encoded.dictionary, tokenizer)
        .take(dict_encoded.indices)
        .fill_null(1)
    )
    return terms.select(["doc_id", "n_bytes"]).append_column(
        "n", pc.multiply(terms["amount"], piece_counts)
    )
