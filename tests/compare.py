"""Compare results regardless of row order, with a tolerance for floating-point values only."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from barsmith.sources.schemas import INPUTS

RELATIVE, ABSOLUTE = 1e-9, 1e-8

# Prices reach tens of millions, and their rounding error propagates to sums and differences.
PNL_COLUMNS = (
    "pnl",
    "day_pnl",
    "total_pnl",
    "open_pnl",
    "closed_pnl",
    "equity",
    "drawdown",
)
COLUMN_TOLERANCES = dict.fromkeys(
    ("macd", "macd_signal", "macd_hist", *PNL_COLUMNS), 1e-6
)

SPARK_TYPES = {
    "VARCHAR": "string",
    "DATE": "date",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUTS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_values = tuple(
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    )
    return exact_values, tuple(
        f"{value:.6g}" for value in row if isinstance(value, float)
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=RELATIVE, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(actual.collect(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    tolerances = [COLUMN_TOLERANCES.get(name, ABSOLUTE) for name in actual.columns]
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other, tolerances)
        ), f"{row} instead of {other}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the DuckDB query result on the same tables."""
    relation = connect(data_dir).sql(sql)
    assert actual.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(relation.columns, relation.types)
    ]
    assert_rows(actual, relation.fetchall())


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one."""
    n_positives = labels.sum()
    rank_sum = probabilities.rank()[labels == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )
