"""Publish pending model forecasts to the trade log and the alert outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import trades, verdicts
from barsmith.plans import publishing
from barsmith.plans.results import ALERTS, Results
from barsmith.queries.trades import PERFORMANCE_SQL_TEMPLATE, PRICED_LOG_SQL
from barsmith.sources.folders import create_scratch_folder
from barsmith.sources.inputs import read_table
from barsmith.sources.schemas import TRADE_LOG
from barsmith.sources.tables import INITIAL_BATCH


def trade_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select at most one signal to log per run and ticker, with buy taking precedence over sell."""
    return verdicts.trade_log_rows(read_table(spark, data_dir, "forecasts"))


TRADE_LOG_ROWS_SQL = """
SELECT run_id, strftime(date, '%Y-%m-%d') AS date, ticker, upper(side) AS signal, close, accuracy
FROM forecasts WHERE side IN ('Buy', 'Sell') AND prediction > 0
QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY side) = 1
"""


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored trade log and the new signals by column name, keeping duplicates."""
    combined_log = trades.union_logs(
        read_table(spark, data_dir, "trade_log"), trade_log_rows(spark, data_dir)
    )
    return combined_log.select("origin", *TRADE_LOG)


UNION_LOGS_SQL = f"""
SELECT 'history' AS origin, row_id, run_id, date, ticker, signal, price AS close, accuracy, note FROM ({PRICED_LOG_SQL})
UNION ALL BY NAME
SELECT 'new' AS origin, * FROM ({TRADE_LOG_ROWS_SQL})
"""


def select_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecasts to alert on: positive predictions from models with test accuracy above 0.5."""
    return verdicts.select_alerts(read_table(spark, data_dir, "forecasts")).drop(
        "prediction"
    )


ALERTED_FORECASTS_SQL = """
SELECT * FROM forecasts WHERE side IN ('Buy', 'Sell') AND prediction > 0 AND accuracy > 0.5 AND NOT isnan(accuracy)
QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY side) = 1
"""
SELECT_ALERTS_SQL = (
    f"SELECT run_id, ticker, side, date, close, accuracy FROM ({ALERTED_FORECASTS_SQL})"
)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one message per alert to the outbox table for delivery, and return the table's rows."""
    results = Results(spark, create_scratch_folder(spark, "alerts"))
    publishing.queue_alerts(results, read_table(spark, data_dir, "forecasts"))
    return results.alerts.read().select(*ALERTS)


ALERT_OUTBOX_SQL = f"""
WITH shortest AS (
    SELECT *, abs(close)::VARCHAR AS text, replace(split_part(text, 'e', 1), '.', '') AS digits,
           try_cast(split_part(text, 'e', 2) AS INTEGER) AS exponent
    FROM ({ALERTED_FORECASTS_SQL})),
plain AS (
    SELECT *, if(signbit(close), '-', '') || CASE
        WHEN exponent IS NULL THEN text
        WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
        ELSE rpad(digits, exponent + 1, '0') || '.0' END AS price
    FROM shortest)
SELECT run_id, strftime(date, '%Y-%m-%d') AS date, ticker, side, close, accuracy,
       concat_ws(chr(10), ticker, 'Close: ' || price,
                 printf('Tomorrow %s: %d (Test Accuracy: %.2f)', side, prediction, accuracy)) AS message
FROM plain
"""


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending forecasts and return each ticker's new signal and alert counts with its updated performance."""
    results = Results(spark, create_scratch_folder(spark, "publish"))
    results.import_trade_log(read_table(spark, data_dir, "trade_log"))
    publishing.publish_forecasts(results, read_table(spark, data_dir, "forecasts"))
    report = results.win_ratio.read([results.trade_log.last_batch()])
    tables_by_count_col = {
        "new_signals": results.trade_log,
        "new_alerts": results.alerts,
    }
    for count_col, table in tables_by_count_col.items():
        counts = (
            table.read().filter(f"batch > {INITIAL_BATCH}").groupBy("ticker").count()
        )
        report = report.join(
            counts.withColumnRenamed("count", count_col), "ticker", "left"
        )
    return report.fillna(0, list(tables_by_count_col)).select(
        "ticker", *tables_by_count_col, "trades", "pnl", "win_ratio_pct"
    )


PUBLISH_FORECASTS_SQL = f"""
SELECT ticker, coalesce(new_signals, 0) AS new_signals, coalesce(new_alerts, 0) AS new_alerts,
       trades, pnl, win_ratio_pct
FROM ({PERFORMANCE_SQL_TEMPLATE.format(log=f"SELECT *, close AS price FROM ({UNION_LOGS_SQL})")})
LEFT JOIN (SELECT ticker, count(*) AS new_signals FROM ({TRADE_LOG_ROWS_SQL}) GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS new_alerts FROM ({SELECT_ALERTS_SQL}) GROUP BY ticker) USING (ticker)
"""
