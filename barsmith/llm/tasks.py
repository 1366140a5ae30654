"""Run this package's NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.folders import write_app_scoped_file

SLICE_BYTES = 2 << 20

_APPS_WITH_PACKAGE: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship barsmith's sources to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _APPS_WITH_PACKAGE:
        return
    package = Path(__file__).resolve().parents[1]
    # If the package was imported from an archive, it was already shipped when the job was submitted.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        spark.sparkContext.addPyFile(
            write_app_scoped_file(
                spark, f"{package.name}-sources.zip", buffer.getvalue()
            )
        )
    _APPS_WITH_PACKAGE.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``func`` to each Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``func`` to each slice produced by ``slice_text_batches``."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``SLICE_BYTES`` of ``text`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column without nulls. Inverse of ``to_binary``."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
