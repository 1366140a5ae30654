"""Declared schemas of the input tables, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

BARS = {
    "ticker": "string",
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}
DELIVERIES = {**BARS, "fetched_at": "timestamp_ntz"}
BAR_LINES = {"line_id": "bigint", "file_name": "string", "line": "string"}
WATCHLIST = {"ticker": "string"}
CLOSE_STATE = {"ticker": "string", "last_close": "double"}
TRADE_LOG = {
    "row_id": "bigint",
    "run_id": "bigint",
    "date": "string",
    "ticker": "string",
    "signal": "string",
    "close": "string",
    "accuracy": "double",
    "note": "string",
}
FORECASTS = {
    "run_id": "bigint",
    "ticker": "string",
    "side": "string",
    "date": "date",
    "close": "double",
    "prediction": "int",
    "accuracy": "double",
}
MODEL_SCORES = {
    "ticker": "string",
    "side": "string",
    "date": "date",
    "split": "string",
    "label": "int",
    "probability": "double",
}
TREE_PARAMS = {
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "subsample": "double",
    "colsample_bytree": "double",
    "min_child_weight": "double",
}
PARAM_GRID = {"param_id": "bigint", "grid_name": "string", **TREE_PARAMS}
TUNING_REQUESTS = {
    "request_id": "bigint",
    "ticker": "string",
    "side": "string",
    "grid_name": "string",
    "scoring": "string",
    "n_splits": "int",
}
FOLD_RESULTS = {
    "ticker": "string",
    "side": "string",
    "param_id": "bigint",
    "fold": "int",
    "tp": "bigint",
    "fp": "bigint",
    "fn": "bigint",
    "tn": "bigint",
}

INPUTS = {
    "bars": DELIVERIES,
    "bar_updates": DELIVERIES,
    "bar_lines": BAR_LINES,
    "watchlist": WATCHLIST,
    "close_state": CLOSE_STATE,
    "trade_log": TRADE_LOG,
    "forecasts": FORECASTS,
    "model_scores": MODEL_SCORES,
    "param_grid": PARAM_GRID,
    "tuning_requests": TUNING_REQUESTS,
    "fold_results": FOLD_RESULTS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing. Matching is case-insensitive."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"{source_name} is missing columns: {', '.join(missing)}")
