"""Market-wide aggregations: a signal screen, signal breadth, forward returns and feature distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.rules import rsi_zone, rule_signals, signal_name
from barsmith.operators.features import FEATURES

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# KLL sketches of this size have a rank error below 0.04%, at 99% confidence.
SKETCH_SIZE = 8192
SKETCH_FAN_IN = 512


def signal_screen(features: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with its momentum, trend, RSI ``zone`` and rule ``signal``."""
    screen_cols = ("close", "rsi", "ema20", "ema50", "adx", "obv")
    latest = features.groupBy("ticker").agg(
        F.max("date").alias("date"),
        *(F.max_by(name, "date").alias(name) for name in screen_cols),
    )
    return latest.withColumns(
        {"zone": rsi_zone(), "signal": signal_name(*rule_signals().values())}
    )


def monthly_breadth(signals: DataFrame) -> DataFrame:
    """Count bars, rule signals, traded tickers and tickers with a signal per month.

    Signals are already partitioned by ticker, so an exact distinct count is cheaper than a sketch.
    """
    ticker_months = signals.groupBy(
        "ticker", F.trunc("date", "month").alias("month")
    ).agg(
        F.expr("count(*) AS bars"),
        F.expr("count_if(buy_signal) AS buys"),
        F.expr("count_if(sell_signal) AS sells"),
    )
    return ticker_months.groupBy("month").agg(
        F.expr("sum(bars) AS bar_count"),
        F.expr("sum(buys) AS buy_signals"),
        F.expr("sum(sells) AS sell_signals"),
        F.expr("count(*) AS tickers"),
        F.expr("count_if(buys > 0) AS buy_tickers"),
        F.expr("count_if(sells > 0) AS sell_tickers"),
    )


def forward_returns(
    signals: DataFrame, horizons: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Aggregate forward returns, and their excess over the same-day market, by year, rule signal and horizon in bars.

    Excess returns are derived from daily sums per signal, which avoids joining each bar to its day's mean.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    leads = (
        F.struct(
            F.lit(n).alias("horizon"),
            F.lead("close", n).over(ticker_window).alias("later"),
        )
        for n in horizons
    )
    signal = F.coalesce(
        signal_name(F.col("buy_signal"), F.col("sell_signal")), F.lit("NONE")
    ).alias("signal")
    bars = signals.select(
        "date", "close", signal, F.array(*leads).alias("ahead")
    ).select("*", F.inline("ahead"))
    valid_bars = bars.filter("close != 0 AND later IS NOT NULL")
    daily = valid_bars.groupBy("date", "horizon", "signal").agg(
        F.expr("count(*) AS bar_count"),
        F.expr("count_if(later > close) AS rises"),
        F.expr("count_if(later < close) AS falls"),
        F.expr("sum(later / close - 1) AS returns"),
    )
    market_window = Window.partitionBy("date", "horizon")
    with_market = daily.withColumn(
        "market",
        F.sum("returns").over(market_window) / F.sum("bar_count").over(market_window),
    )
    return with_market.groupBy(F.year("date").alias("year"), "signal", "horizon").agg(
        *(F.sum(name).alias(name) for name in ("bar_count", "rises", "falls")),
        F.expr("sum(returns) / sum(bar_count) AS mean_return"),
        F.expr("sum(returns - bar_count * market) / sum(bar_count) AS mean_excess"),
    )


def feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute the exact value count and approximate ``QUANTILES`` per feature and year.

    Each task builds sketches of its own partition. They are merged in two stages, so that no single task
    has to read all the sketches for a year.
    """
    sketch_exprs = ", ".join(
        f"'{name}', kll_sketch_agg_double({name}, {SKETCH_SIZE})" for name in FEATURES
    )
    salted = features.withColumns(
        {"year": F.year("date"), "part": F.spark_partition_id() % SKETCH_FAN_IN}
    )
    partial_sketches = salted.groupBy("year", "part").agg(
        F.expr(f"map({sketch_exprs}) AS sketches")
    )
    merged = (
        partial_sketches.selectExpr("year", "explode(sketches) AS (feature, sketch)")
        .groupBy("feature", "year")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    )
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {rank}D) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return merged.filter("value_count > 0").selectExpr(
        "feature", "year", "value_count", *quantiles
    )
