"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.llm.tables import TABLE_SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "size",
    "copies",
    "kept",
    "block",
    "group",
    "sequence",
    "runs",
    "lines",
    "unit",
    "length",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two\u00a0words ▁and ▁▁marks  \n\n",
    "İstanbul ΟΔΟΣ J\u030c e\u0301 \u0301x Straße ÉTÉ, ﬁn 😀\x00\x1c\x85end",
    "It's <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s></s> don't!!! 12.5% a.'s\r\n",
    "x" * 5000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string", rows)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def make_edge_case_rows(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Generate rows with edge-case and very long texts, a null ID, a duplicate row and two texts sharing an ID."""
    rng = random.Random(seed)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 30_000),
                *(random_text(rng, 7 * n) for n in range(1, 30)),
            ],
            -3,
        )
    )
    return [
        *rows,
        (None, "no id at all"),
        rows[-1],
        (rows[-2][0], "another text under the same id"),
    ]


def sql(query: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
    return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
