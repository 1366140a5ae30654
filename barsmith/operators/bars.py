"""Deduplicate and clean raw deliveries into one current, complete bar per ticker and day.

Deliveries can be arbitrarily skewed towards a polled ticker, so they are aggregated by ticker and date,
in constant memory per day, before anything is grouped by ticker alone. After that, a ticker has at most
one row per calendar day, which bounds the size of every per-ticker window and model in this library.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.distribution import (
    is_broadcastable,
    repartition_if_large,
    repartition_across_cores,
)
from barsmith.sources.schemas import BAR_KEY, BAR_VALUES, BARS, PRICES

LOOKBACK_MONTHS = 48


def is_complete() -> Column:
    """Return a predicate that is true when none of a bar's fields is null or NaN."""
    not_null_checks = [f"`{name}` IS NOT NULL" for name in BARS]
    not_nan_checks = [f"NOT isnan(`{name}`)" for name in PRICES]
    return F.expr(" AND ".join(not_null_checks + not_nan_checks))


def get_current_versions(deliveries: DataFrame) -> DataFrame:
    """Return the most recently fetched delivery for each ticker and date, with a ``complete`` flag.

    Using one ``max_by`` per column, rather than one over a struct, keeps this a hash aggregation and lets
    Spark prune unused columns before the shuffle.
    """
    return (
        repartition_if_large(deliveries, *BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.expr(f"max_by(`{name}`, fetched_at) AS `{name}`")
                for name in BAR_VALUES
            ),
            F.max("fetched_at").alias("fetched_at"),
            F.max_by(is_complete(), "fetched_at").alias("complete"),
        )
    )


def clean_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each bar, dropping incomplete ones without falling back to an older version."""
    return get_current_versions(deliveries).filter("complete").select(*BARS)


def in_lookback(as_of: Column | datetime.date, months: int = LOOKBACK_MONTHS) -> Column:
    """Return a predicate that is true when ``date`` is in the range ``(as_of - months, as_of]``."""
    end = F.lit(as_of)
    return (F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end)


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the rows whose ticker has an exact match in ``tickers``."""
    return df.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def get_watched_bars(deliveries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``clean_bars`` for the tickers on a watchlist.

    A small watchlist is broadcast to filter out other tickers before the shuffle. A larger one is joined after
    deduplication, when there are no hot keys left.
    """
    if is_broadcastable(tickers := watchlist.select("ticker")):
        return clean_bars(deliveries.join(F.broadcast(tickers), "ticker", "left_semi"))
    return filter_by_tickers(clean_bars(deliveries), tickers)


def scan_bars(
    deliveries: DataFrame,
    watchlist: DataFrame,
    as_of: datetime.date,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return clean bars for watched tickers in the lookback window. The date filter is pushed down to the scan."""
    return get_watched_bars(deliveries.filter(in_lookback(as_of, months)), watchlist)


def summarize_latest_bars(bars: DataFrame) -> DataFrame:
    """Aggregate clean bars into ``bar_count``, ``last_date`` and ``last_close`` per ticker."""
    return bars.groupBy("ticker").agg(
        F.count("*").alias("bar_count"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
    )


def with_stored_close(df: DataFrame, close_state: DataFrame) -> DataFrame:
    """Add each ticker's ``stored_close``, which is null if the stored value is missing, null or NaN."""
    stored_closes = close_state.selectExpr(
        "ticker", "nanvl(last_close, NULL) AS stored_close"
    )
    return df.join(stored_closes, "ticker", "left")


def filter_changed_tickers(latest_bars: DataFrame, close_state: DataFrame) -> DataFrame:
    """Keep the ``summarize_latest_bars`` rows whose close is not exactly the stored close. Dates are not compared."""
    return with_stored_close(latest_bars, close_state).filter(
        "last_close IS DISTINCT FROM stored_close"
    )


def due_lookbacks(
    deliveries: DataFrame,
    watchlist: DataFrame,
    close_state: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """For each ``as_of`` date in a range, return ``scan_bars`` for the tickers that day's run would process.

    A run skips a ticker whose last close equals the stored close, and either way that close ends up stored.
    The first day is therefore compared with ``close_state`` and each later bar with the previous bar, which
    resolves all days in one pass without executing any runs. Rows are repartitioned by ticker, so each day's
    copy of the lookback is created in the partition where it will be fitted and is never shuffled.
    """
    date, start = F.col("date"), F.lit(start_date)
    in_any_lookback = (date > F.add_months(start, -months)) & (date <= F.lit(end_date))
    watched_bars = get_watched_bars(deliveries.filter(in_any_lookback), watchlist)
    bars = with_stored_close(
        repartition_if_large(
            repartition_across_cores(watched_bars, "ticker"), "ticker"
        ),
        close_state,
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    is_latest_for_any_run = F.coalesce(
        F.lead(date).over(ticker_window) > start, F.lit(True)
    )
    previous_close = F.coalesce(
        F.when(date > start, F.lag("close").over(ticker_window)), F.col("stored_close")
    )
    run_day = F.when(
        is_latest_for_any_run & ~previous_close.eqNullSafe(F.col("close")),
        F.greatest(date, start),
    )
    run_days = F.collect_list("run_day").over(Window.partitionBy("ticker"))
    with_run_days = bars.withColumn("run_day", run_day).withColumn("run_days", run_days)
    return with_run_days.select(*BARS, F.explode("run_days").alias("as_of")).filter(
        in_lookback(F.col("as_of"), months)
    )


def watchlist_status(
    watchlist: DataFrame, latest_bars: DataFrame, close_state: DataFrame
) -> DataFrame:
    """Classify each watched ticker as ``due``, or as skipped with status ``unchanged`` or ``no_data``."""
    watched_tickers = watchlist.select("ticker").dropna().distinct()
    status = (
        F.when(F.col("last_date").isNull(), "no_data")
        .when(F.col("last_close") == F.col("stored_close"), "unchanged")
        .otherwise("due")
    )
    return with_stored_close(
        watched_tickers.join(latest_bars, "ticker", "left"), close_state
    ).select(
        "ticker",
        F.zeroifnull("bar_count").alias("bar_count"),
        "last_date",
        status.alias("status"),
    )


def quality_report(deliveries: DataFrame) -> DataFrame:
    """Count each ticker's duplicate deliveries, superseded versions, incomplete bars and usable bars."""
    versions = (
        repartition_if_large(deliveries, *BAR_KEY)
        .groupBy(*BAR_KEY, "fetched_at")
        .agg(F.count("*").alias("copies"), F.bool_and(is_complete()).alias("complete"))
    )
    daily_counts = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.max_by("complete", "fetched_at").alias("complete"),
    )
    return daily_counts.groupBy("ticker").agg(
        F.expr("sum(copies) AS delivered"),
        F.expr("sum(copies - versions) AS repeats"),
        F.expr("sum(versions - 1) AS superseded"),
        F.expr("count_if(NOT complete) AS incomplete"),
        F.expr("count_if(complete) AS usable"),
        F.expr("min(date) FILTER (WHERE complete) AS first_date"),
        F.expr("max(date) FILTER (WHERE complete) AS last_date"),
    )
