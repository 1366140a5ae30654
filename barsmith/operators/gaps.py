"""Detect missing days in each ticker's bars.

Windows are row-based rather than date-based, so a missing bar silently extends every indicator window that spans it.
The gaps identify which downloads to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.distribution import broadcast_if_small
from barsmith.sources.folders import materialize


def find_bar_gaps(bars: DataFrame) -> DataFrame:
    """Return one row per pair of a ticker's consecutive clean bars that skips a weekday or a day with any bar.

    Bars alone cannot distinguish a holiday from a day on which nearly every download failed, so both are reported.
    A day's coverage is the fraction of tickers with a bar on that day, among those whose date range includes it. A
    gap's ``coverage`` is the maximum over its days: near 1 if only this ticker is missing, near 0 if all are.
    """
    prev_date = F.lag("date").over(Window.partitionBy("ticker").orderBy("date"))
    intervals = materialize(
        bars.select(
            "ticker", prev_date.alias("after_date"), F.col("date").alias("before_date")
        ),
        "steps",
    )
    days = intervals.withColumn(
        "day",
        F.expr("explode(sequence(coalesce(after_date + 1, before_date), before_date))"),
    )
    daily_coverage = days.groupBy("day").agg(
        F.expr("avg(int(day = before_date)) AS coverage")
    )
    calendar = broadcast_if_small(
        daily_coverage.filter("coverage > 0 OR weekday(day) < 5")
    )
    return (
        days.filter("day < before_date")
        .join(calendar, "day")
        .groupBy("ticker", "after_date", "before_date")
        .agg(F.count("*").alias("missing_days"), F.max("coverage").alias("coverage"))
    )
