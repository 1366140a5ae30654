"""Compute the daily equity curve of logged trades, including the unrealized P&L of open trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.text import parse_day
from barsmith.sources.folders import materialize


def filter_dated_trades(replayed_log: DataFrame) -> DataFrame:
    """Return the closed and open trades from ``walk_log`` whose entry, and exit if any, has a price and valid date."""
    entry = F.when(F.col("closes"), F.col("entry")).when(
        F.col("final"), F.col("holding")
    )
    trades = replayed_log.select(
        "ticker",
        "closes",
        parse_day(entry.date).alias("entry_date"),
        entry.price.alias("entry_price"),
        F.when(F.col("closes"), parse_day(F.col("date"))).alias("exit_date"),
        "pnl",
    )
    valid_entries = trades.filter("entry_date IS NOT NULL AND entry_price IS NOT NULL")
    return valid_entries.filter(
        "NOT closes OR (exit_date IS NOT NULL AND pnl IS NOT NULL)"
    ).drop("closes")


def equity_curve(replayed_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute open and closed P&L, equity and drawdown for each date in the clean bars or ``filter_dated_trades``.

    Instead of being exploded into one row per open day, a trade contributes a delta on each day its value changes.
    The deltas are summed by date, so the running sums process only one row per calendar day.
    """
    trades = materialize(filter_dated_trades(replayed_log), "trades")
    entries = trades.selectExpr(
        "entry_date AS date", "1 AS opened", "0D AS open_pnl", "0D AS closed_pnl"
    )
    exits = trades.dropna(subset="exit_date").selectExpr("exit_date", "-1", "0D", "pnl")
    deltas = entries.union(exits).union(
        _revaluations(trades, bars).selectExpr("date", "0", "change", "0D")
    )
    daily_deltas = deltas.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )

    running_window = Window.orderBy("date")
    totals = daily_deltas.select(
        "date",
        *(F.sum(name).over(running_window).alias(name) for name in deltas.columns[1:]),
    )
    # With no open trades, any remaining open P&L is floating-point rounding error.
    pnl_df = totals.selectExpr(
        "date",
        "opened AS open_trades",
        "if(opened > 0, open_pnl, 0) AS open_pnl",
        "closed_pnl",
    )
    curve = pnl_df.withColumn("equity", F.col("open_pnl") + F.col("closed_pnl"))
    return curve.withColumn(
        "drawdown",
        F.greatest(F.max("equity").over(running_window), F.lit(0.0)) - F.col("equity"),
    )


def _revaluations(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each bar's mark-to-market ``change`` in open P&L, plus a reversal of a trade's open P&L on its exit date.

    A ticker's trades do not overlap, so those held overnight add at most one row per day to its bars.
    """
    overnight_trades = trades.filter("exit_date IS NULL OR exit_date > entry_date")
    entries = overnight_trades.selectExpr(
        "ticker", "entry_date AS date", "struct(entry_price, exit_date) AS trade"
    )
    timeline = bars.select("ticker", "date", "close").unionByName(
        entries, allowMissingColumns=True
    )
    window = Window.partitionBy("ticker").orderBy("date", F.col("trade").isNull())
    gain = F.expr("if(date >= trade.exit_date, NULL, close - trade.entry_price)")
    gains = timeline.withColumn(
        "trade", F.last("trade", ignorenulls=True).over(window)
    ).withColumn("gain", gain)
    adjacent_gains = gains.withColumns(
        {"before": F.lag("gain").over(window), "after": F.lead("gain").over(window)}
    )
    reversal_date = "if(gain IS NOT NULL AND after IS NULL, trade.exit_date, NULL)"
    stack_expr = f"stack(2, date, coalesce(gain - coalesce(before, 0), 0), {reversal_date}, -gain) AS (date, change)"
    return adjacent_gains.selectExpr(stack_expr).dropna(subset="date")
