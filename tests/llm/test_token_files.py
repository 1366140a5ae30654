"""Tests that token IDs round-trip losslessly through token files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from barsmith.llm import queries
from barsmith.llm.queries import WORD_TOKENIZER
from barsmith.llm.token_files import (
    compress_planes,
    decompress_planes,
    read_chunk_index,
    read_tokens,
    write_tokens,
)
from barsmith.llm.tokenizing import TokenizerFile
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, sql
from tests.llm.tokens import library_encoder, pack_token_ids


def ids_of(text):
    return [*library_encoder(WORD_TOKENIZER)(text), 2]


def test_stored_token_ids_query_round_trips_documents_in_order(spark, small_data_dir):
    doc_ids, texts = zip(
        *sql("SELECT doc_id, text FROM documents ORDER BY doc_id", small_data_dir)
    )
    encoded = list(map(ids_of, texts))
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(
        doc_ids,
        starts,
        map(len, encoded),
        (zlib.crc32(pack_token_ids(ids)) for ids in encoded),
    )
    assert_rows(queries.stored_token_ids(spark, small_data_dir), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_with_many_shards_and_small_blocks(
    spark, many_blocks, tmp_path, plane_bits
):
    write_tokens(
        documents(spark, make_edge_case_rows()),
        tmp_path,
        TokenizerFile.read(WORD_TOKENIZER),
        2,
        701,
        plane_bits,
    )
    stored_df = read_tokens(spark, tmp_path)
    expected = [
        (doc_id, pack_token_ids(ids_of(text))) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(stored_df.select("doc_id", "ids"), expected)
    in_range_df = read_tokens(spark, tmp_path, (-3, 20)).select("doc_id", "ids")
    assert_rows(in_range_df, [row for row in expected if row[0] in range(-3, 21)])

    doc_ids, starts, lengths, _ = zip(
        *sorted(stored_df.collect(), key=lambda row: row.start)
    )
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    index = read_chunk_index(spark, tmp_path).toPandas().sort_values("start")
    assert index.shard.nunique() > 1 and index.start.tolist() == [
        0,
        *accumulate(index.n_ids[:-1]),
    ]
    assert (
        index[index.duplicated("shard", keep="last")].n_ids == 701
    ).all() and index.n_ids.sum() == sum(lengths)
    assert all((tmp_path / "chunks" / name).exists() for name in index.file)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("ids", [[0], [255, 256, 1], [2**32 - 1, 0, 70_000] * 11])
def test_plane_compression_round_trips_ids_of_any_bit_width(ids, plane_bits):
    assert (
        decompress_planes(
            compress_planes(np.array(ids, "<u4"), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


def test_rejects_overwrite_and_detects_corrupt_chunk(spark, tmp_path):
    docs_df = documents(spark, [(1, "a few words")])
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    write_tokens(docs_df, tmp_path, tokenizer, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, tmp_path, tokenizer, 2)
    # Simulate corruption by adding a second chunk with an invalid checksum.
    chunks = pq.read_table(tmp_path / "chunks")
    pq.write_table(
        chunks.drop_columns("crc32").append_column("crc32", pa.array([0])),
        tmp_path / "chunks/bad.parquet",
    )
    with pytest.raises(PythonException, match="is corrupt"):
        read_tokens(spark, tmp_path).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(documents(spark, []), tmp_path, TokenizerFile.read(WORD_TOKENIZER), 2)
    assert read_tokens(spark, tmp_path).collect() == []
