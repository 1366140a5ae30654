"""Store a corpus as blocks of token ids, transposed into byte or bit planes that are compressed separately.

The high bits of token ids vary far less than the low bits, so each plane gets its own Zstandard frame.
A corpus is a directory of two Parquet tables, so Spark can commit it on any file system and tolerate task failures:

- ``chunks``: one file per ``shard`` (a ``doc_id`` range). Each row is a fixed-size block of ids with its ``planes``,
  a ``crc32`` of its ids and the ``documents`` it overlaps. Only the last block of a shard may be smaller.
- ``index``: each chunk's ``file``, global ``start`` offset, size and ``doc_id`` range.
  It is written last, so a corpus without an index is incomplete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.distribution import broadcast_if_small
from barsmith.llm.steps import with_exclusive_prefix_sum
from barsmith.llm.tables import select_texts
from barsmith.llm.tasks import map_partitions, slice_text_batches, to_binary
from barsmith.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile, load_tokenizer

DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
CHUNK_SCHEMA = (
    "offset bigint, n_ids bigint, crc32 bigint, n_bytes bigint, plane_bits bigint, planes array<binary>, "
    "first_doc_id bigint, last_doc_id bigint, documents array<struct<doc_id bigint, offset bigint, n_tokens bigint>>"
)
PART_SCHEMA = "shard int, chunk_offset bigint, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
# The planes are already compressed, and small row groups let readers skip chunks they do not need.
CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    block_ids: int = 65536,
    plane_bits: int = 8,
) -> None:
    """Write each row's token ids and ``end_id`` to a new corpus, in ascending ``doc_id``, as 1- or 8-bit planes.

    Null or empty text is encoded as just ``end_id``, and long texts span as many blocks as needed. Null ids sort
    first, texts with the same id are ordered by hash, and duplicate rows are kept. Other columns are ignored,
    and empty input gives an empty corpus. Raises an error instead of overwriting an existing corpus.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and block_ids at least 1")
    sort_keys = ["doc_id", F.xxhash64("text")]
    shards_df = (
        select_texts(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(
        _encode_shard,
        tokenizer=tokenizer,
        end_id=end_id,
        block_ids=block_ids,
        plane_bits=plane_bits,
    )
    chunks_df = map_partitions(shards_df, encode, CHUNK_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    chunks_df.write.options(**CHUNK_FILE_OPTIONS).parquet(f"{path}/chunks")

    metadata_df = _read_chunks(docs_df.sparkSession, path).selectExpr(
        "shard",
        "offset",
        "n_ids",
        "n_bytes",
        "first_doc_id",
        "last_doc_id",
        "_metadata.file_name AS file",
    )
    index_df = with_exclusive_prefix_sum(
        metadata_df.withColumn("block", F.col("shard")),
        "start",
        F.col("n_ids"),
        ["offset"],
    )
    index_df.write.parquet(f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32).

    If ``doc_id_range`` is given, read only the documents in that inclusive range, skipping other chunks. A chunk
    with a checksum mismatch fails the read. Only documents that span chunks are shuffled.
    """
    chunks_df = _read_chunks(spark, path)
    if doc_id_range:
        within_upper_bound = F.col("first_doc_id").isNull() | (
            F.col("first_doc_id") <= doc_id_range[1]
        )
        chunks_df = chunks_df.filter(
            within_upper_bound & (F.col("last_doc_id") >= doc_id_range[0])
        )
    complete_df, fragments_df = (
        map_partitions(chunks_df, partial(_decode_chunks, whole=whole), PART_SCHEMA)
        for whole in (True, False)
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("chunk_offset", "ids"))).ids
    concatenated_ids = F.aggregate(
        sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    reassembled_df = fragments_df.groupBy("shard", "doc_id", "offset", "n_tokens").agg(
        concatenated_ids
    )

    shard_starts_df = broadcast_if_small(
        read_chunk_index(spark, path).filter("offset = 0").select("shard", "start")
    )
    docs_df = (
        complete_df.drop("chunk_offset")
        .unionByName(reassembled_df)
        .join(shard_starts_df, "shard")
    )
    docs_df = docs_df.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")
    return (
        docs_df.filter(F.col("doc_id").between(*doc_id_range))
        if doc_id_range
        else docs_df
    )


def compress_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compress each byte or bit plane into its own frame, from the least significant to the highest one in use."""
    n_planes = -(-max(1, int(ids.max()).bit_length()) // plane_bits)
    planes = ((ids >> plane * plane_bits).astype(np.uint8) for plane in range(n_planes))
    if plane_bits == 1:
        planes = (np.packbits(plane & 1, bitorder="little") for plane in planes)
    return list(map(zstandard.ZstdCompressor().compress, planes))


def decompress_planes(frames: list[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct token ids from the frames produced by ``compress_planes``."""
    ids = np.zeros(n_ids, TOKEN_ID_DTYPE)
    for plane, frame in enumerate(frames):
        values = np.frombuffer(zstandard.decompress(frame), np.uint8)
        if plane_bits == 1:
            values = np.unpackbits(values, count=n_ids, bitorder="little")
        ids |= values.astype(TOKEN_ID_DTYPE) << plane * plane_bits
    return ids


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CHUNK_SCHEMA}, shard int").parquet(f"{path}/chunks")


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    block_ids: int,
    plane_bits: int,
) -> Iterator[pa.RecordBatch]:
    n_written = 0
    buffer = np.empty(0, TOKEN_ID_DTYPE)
    documents = pa.array([], DOCUMENT_TYPE)
    for texts in slice_text_batches(batches):
        ids, offsets = load_tokenizer(tokenizer).encode(texts["text"], end_id)
        doc_columns = [
            texts["doc_id"],
            n_written + len(buffer) + offsets[:-1],
            np.diff(offsets),
        ]
        documents = pa.concat_arrays(
            [
                documents,
                pa.StructArray.from_arrays(doc_columns, fields=list(DOCUMENT_TYPE)),
            ]
        )
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_ids:
            starts, ends = _document_bounds(documents)
            yield _encode_chunk(
                buffer[:block_ids],
                n_written,
                documents.filter(starts < n_written + block_ids),
                plane_bits,
            )
            n_written = n_written + block_ids
            buffer = buffer[block_ids:]
            documents = documents.filter(ends > n_written)
    if len(buffer):
        yield _encode_chunk(buffer, n_written, documents, plane_bits)


def _document_bounds(documents: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    starts = documents.field("offset").to_numpy()
    return starts, starts + documents.field("n_tokens").to_numpy()


def _encode_chunk(
    ids: np.ndarray, offset: int, documents: pa.StructArray, plane_bits: int
) -> pa.RecordBatch:
    planes = compress_planes(ids, plane_bits)
    return pa.record_batch(
        {
            "offset": [offset],
            "n_ids": [len(ids)],
            "crc32": [zlib.crc32(ids)],
            "n_bytes": [sum(map(len, planes))],
            "plane_bits": [plane_bits],
            "planes": [planes],
            "first_doc_id": documents.field("doc_id")[:1],
            "last_doc_id": documents.field("doc_id")[-1:],
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
        }
    )


def _decode_chunks(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete documents if ``whole``, otherwise its fragments of documents that span chunks."""
    for batch in batches:
        for chunk, doc_list in zip(
            batch.drop_columns("documents").to_pylist(), batch["documents"]
        ):
            ids = decompress_planes(
                chunk["planes"], chunk["plane_bits"], chunk["n_ids"]
            )
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"the chunk at offset {chunk['offset']} of shard {chunk['shard']} is corrupt"
                )
            documents = doc_list.values
            starts, ends = (
                bound - chunk["offset"] for bound in _document_bounds(documents)
            )
            columns = {
                "shard": np.full(len(documents), chunk["shard"], np.int32),
                "chunk_offset": np.full(len(documents), chunk["offset"]),
                **{field.name: documents.field(field.name) for field in DOCUMENT_TYPE},
                "ids": to_binary(ids, np.append(np.maximum(starts, 0), len(ids))),
            }
            yield pa.record_batch(columns).filter(
                ((starts >= 0) & (ends <= len(ids))) == whole
            )
