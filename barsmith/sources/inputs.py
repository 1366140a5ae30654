"""Read input tables using their declared schemas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.folders import Folder
from barsmith.sources.schemas import (
    INPUTS,
    Schema,
    to_ddl,
    empty_dataframe,
    require_columns,
)

logger = logging.getLogger(__name__)

# Fields in these tables may contain newlines, so each CSV file is read by one task. Other tables stay splittable.
FREE_TEXT_TABLES = ("trade_log", "bar_lines", "watchlist")

# An unquoted empty field is read as null, and a quoted one ("") as an empty string.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0"}


def read_input(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Read Parquet, or CSV with a header, raising an error that lists any missing columns.

    Without this check, a missing column would be read as null and every bar would be silently dropped as
    incomplete. CSV values that cannot be cast to their declared type become null and are counted in a warning.
    """
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=multiline)
    raw_df = reader.load(path)
    require_columns(raw_df.columns, schema, path)
    if file_format != "csv":
        return reader.schema(to_ddl(schema)).load(path)
    casts = {name: F.col(name).try_cast(dtype) for name, dtype in schema.items()}
    error_counts = raw_df.agg(
        *(
            F.count_if((F.col(name) != "") & col.isNull()).alias(name)
            for name, col in casts.items()
        )
    )
    if malformed := {
        name: count for name, count in error_counts.first().asDict().items() if count
    }:
        logger.warning(
            "%s has malformed values, which read as null: %s", path, malformed
        )
    return raw_df.select(*(col.alias(name) for name, col in casts.items()))


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one of the ``INPUTS`` tables from ``<data_dir>/<name>.<file_format>``."""
    return read_input(
        spark,
        f"{data_dir}/{name}.{file_format}",
        INPUTS[name],
        file_format,
        name in FREE_TEXT_TABLES,
    )


def has_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> bool:
    return Folder(spark, f"{data_dir}/{name}.{file_format}").exists()


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if has_table(spark, data_dir, name, file_format):
        return read_table(spark, data_dir, name, file_format)
    return empty_dataframe(spark, INPUTS[name])
