"""Input table schemas and the document projection shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.inputs import read_input

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return read_input(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def nest_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``keys`` to avoid column name collisions in joins."""
    return df.select(F.struct("*").alias("row"), *keys)
