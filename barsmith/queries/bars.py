"""Queries for current bars and the tickers that need processing."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import bars, gaps
from barsmith.sources.inputs import read_table

AS_OF = datetime.date(2024, 12, 31)

IS_COMPLETE_SQL = """coalesce(
    NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AND volume IS NOT NULL, false)"""

CURRENT_BARS_SQL = """
SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
"""


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history to the latest bar per ticker and date, dropping incomplete bars."""
    return bars.clean_bars(read_table(spark, data_dir, "bars"))


CLEAN_BARS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM ({CURRENT_BARS_SQL}) WHERE {IS_COMPLETE_SQL}
"""


def scan_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = AS_OF,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the watchlist tickers' clean bars for the 48 months up to ``as_of``, from Parquet or CSV."""
    raw_bars, watchlist = (
        read_table(spark, data_dir, name, file_format) for name in ("bars", "watchlist")
    )
    return bars.scan_bars(raw_bars, watchlist, as_of)


SCAN_BARS_SQL = f"""
SELECT * FROM ({CLEAN_BARS_SQL})
WHERE date > DATE '{AS_OF}' - INTERVAL 48 MONTH AND date <= DATE '{AS_OF}'
  AND ticker IN (SELECT ticker FROM watchlist)
"""


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, superseded, incomplete and usable raw rows per ticker."""
    return bars.quality_report(read_table(spark, data_dir, "bars"))


BAR_QUALITY_REPORT_SQL = f"""
WITH judged AS (
    SELECT ticker, date, CASE
        WHEN row_number() OVER (PARTITION BY ticker, date, fetched_at) > 1 THEN 'repeat'
        WHEN fetched_at < max(fetched_at) OVER (PARTITION BY ticker, date) THEN 'superseded'
        WHEN {IS_COMPLETE_SQL} THEN 'usable' ELSE 'incomplete' END AS kind
    FROM bars)
SELECT ticker, count(*) AS delivered,
       count(*) FILTER (kind = 'repeat') AS repeats,
       count(*) FILTER (kind = 'superseded') AS superseded,
       count(*) FILTER (kind = 'incomplete') AS incomplete,
       count(*) FILTER (kind = 'usable') AS usable,
       min(date) FILTER (kind = 'usable') AS first_date,
       max(date) FILTER (kind = 'usable') AS last_date
FROM judged GROUP BY ticker
"""


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing days in each ticker's history, with their coverage across tickers."""
    return gaps.find_bar_gaps(clean_bars(spark, data_dir))


BAR_GAPS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
listed AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean GROUP BY ticker),
calendar AS (
    SELECT date, count(close) / count(*) AS coverage FROM listed LEFT JOIN clean USING (ticker, date)
    GROUP BY date HAVING coverage > 0 OR isodow(date) <= 5),
steps AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS after_date, date AS before_date FROM clean)
SELECT ticker, after_date, before_date, count(*) AS missing_days, max(coverage) AS coverage
FROM steps JOIN calendar ON date > after_date AND date < before_date GROUP BY ALL
"""


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last trading day and close."""
    return bars.summarize_latest_bars(clean_bars(spark, data_dir)).drop("bar_count")


LATEST_BAR_SQL = f"""
SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM ({CLEAN_BARS_SQL}) GROUP BY ticker
"""


def changed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that are new or whose last close differs from the stored one."""
    return bars.filter_changed_tickers(
        latest_bar(spark, data_dir), read_table(spark, data_dir, "close_state")
    )


CHANGED_TICKERS_SQL = f"""
SELECT l.*, s.last_close AS stored_close
FROM ({LATEST_BAR_SQL}) l LEFT JOIN (SELECT * FROM close_state WHERE NOT isnan(last_close)) s USING (ticker)
WHERE l.last_close IS DISTINCT FROM s.last_close
"""


def watchlist_status(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Report whether the daily job will process each watchlist ticker, or why it will be skipped."""
    latest = bars.summarize_latest_bars(scan_bars(spark, data_dir, as_of))
    watchlist, close_state = (
        read_table(spark, data_dir, name) for name in ("watchlist", "close_state")
    )
    return bars.watchlist_status(watchlist, latest, close_state)


WATCHLIST_STATUS_SQL = f"""
SELECT w.ticker, count(b.date) AS bar_count, max(b.date) AS last_date,
       CASE WHEN count(b.date) = 0 THEN 'no_data'
            WHEN arg_max(b.close, b.date) = any_value(s.last_close) THEN 'unchanged' ELSE 'due' END AS status
FROM (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL) w
LEFT JOIN ({SCAN_BARS_SQL}) b ON b.ticker = w.ticker
LEFT JOIN close_state s ON s.ticker = w.ticker
GROUP BY w.ticker
"""
