"""Convert raw documents into packed training sequences in five materialized stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the
last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.line_dedup import drop_repeated_lines
from barsmith.llm.mixing import assign_cyclic_weights, mix_sources
from barsmith.llm.near_dedup import drop_near_duplicates
from barsmith.llm.packing import pack_documents
from barsmith.llm.quality import drop_low_quality, train_quality_model
from barsmith.llm.queries import CONTEXT_TOKENS, WORD_TOKENIZER
from barsmith.llm.tables import read_table
from barsmith.llm.tokenizing import TokenizerFile
from barsmith.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or classified as low quality. Null and empty texts count as short."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop documents left blank and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster at 80% five-word shingle similarity. Documents with no words are retained."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, with source weights cycling through 1, 2, 3 (null source last)."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of every row, including duplicates, into sequences. Null text yields only the end token."""
    return pack_documents(
        docs, TokenizerFile.read(WORD_TOKENIZER), end_id=1, capacity=CONTEXT_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each output as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
