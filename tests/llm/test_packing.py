"""Tests that packing preserves every token and is about as compact as sequential best-fit decreasing."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import defaultdict

import pytest

from barsmith.llm.packing import assemble_sequences, best_fit, pack_documents
from barsmith.llm.queries import WORD_TOKENIZER
from barsmith.llm.tokenizing import TokenizerFile
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, table
from tests.llm.tokens import library_encoder, pack_token_ids

ITEMS = "key bigint, length bigint"


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_edge_case_rows_are_split_packed_and_reassembled(spark):
    pieces_df = pack_documents(
        documents(spark, make_edge_case_rows()),
        TokenizerFile.read(WORD_TOKENIZER),
        1,
        512,
        with_ids=True,
    )
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*library_encoder(WORD_TOKENIZER)(text), 1]
        parts = [ids[start : start + 512] for start in range(0, len(ids), 512)]
        expected += [
            (doc_id, n, 512 * n, len(part), zlib.crc32(pack_token_ids(part)))
            for n, part in enumerate(parts)
        ]
    assert_rows(
        pieces_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )

    pieces = pieces_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert count_gapless_sequences(pieces, 512) == len(sequences)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_skewed_lengths_pack_about_as_tightly_as_sequential_best_fit(
    spark, many_blocks
):
    rng = random.Random(1)
    lengths = [min(256, int(rng.lognormvariate(3.8, 0.9)) + 1) for _ in range(2000)] + [
        3
    ] * 1000
    items_df = table(spark, ITEMS, enumerate(lengths))
    placements = items_df.join(best_fit(items_df, 256), "key").collect()
    assert sorted(row.key for row in placements) == list(range(len(lengths)))
    assert count_gapless_sequences(placements, 256) <= 1.005 * best_fit_decreasing(
        lengths, 256
    )


def test_best_fit_picks_tightest_gap_and_resolves_conflicts_by_rank(spark):
    placements = {
        row.key: row
        for row in best_fit(
            table(spark, ITEMS, enumerate([6, 7, 9, 3, 3])), 10
        ).collect()
    }
    assert [placements[key][1:] for key in (3, 4)] == [
        (placements[1].sequence_id, 7),
        (placements[0].sequence_id, 6),
    ]


def test_rejects_item_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length 11"):
        best_fit(table(spark, ITEMS, [(1, 11)]), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), TokenizerFile.read(WORD_TOKENIZER), 1
        ).collect()
        == []
    )
