"""Pair signals into trades and compute their PnL.

Trading is long only, one unit at a time, with no transaction costs. BUY opens a trade when none is open,
SELL closes an open one, and every other row is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.rules import BUY, SELL
from barsmith.functions.text import parse_price
from barsmith.operators.sequences import Ordering, with_running_totals

# Dates are compared as strings. Within a date, imported rows sort first, by row_id, followed by the rows
# that jobs appended, which have no row_id, by run_id.
LOG_ORDER = Ordering(keys=("ticker",), order=("date", "row_id", "run_id"))

LOG_ROW = ("row_id", "run_id", "date", "signal", "price")


def with_prices(log: DataFrame) -> DataFrame:
    """Add a numeric ``price`` by parsing ``close`` if it is a string, or casting it to double otherwise."""
    is_string = dict(log.dtypes)["close"] == "string"
    return log.withColumn(
        "price", parse_price("close") if is_string else F.col("close").cast("double")
    )


def union_logs(history: DataFrame, new: DataFrame) -> DataFrame:
    """Union both logs by column name, adding each row's ``origin`` and converting ``close`` to a number."""
    history_rows, new_rows = (
        with_prices(log)
        .withColumns({"origin": F.lit(origin), "close": F.col("price")})
        .drop("price")
        for origin, log in (("history", history), ("new", new))
    )
    return history_rows.unionByName(new_rows, allowMissingColumns=True)


def order_log(log: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number per ticker in log order. Rows with a null ticker are dropped."""
    return with_running_totals(
        log.filter("ticker IS NOT NULL"), LOG_ORDER, {"position": F.lit(1)}
    )


def _previous_signal(window: WindowSpec) -> Column:
    return F.last("signal", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def walk_signals(
    signals: DataFrame, window: WindowSpec, entry: Sequence[str] = ("date", "price")
) -> DataFrame:
    """Simulate trading each row's ``signal`` (BUY, SELL or null) at its ``price``, keeping all rows.

    Adds whether the row ``closes`` a trade, the ``entry`` columns of the row that last opened one, and
    ``pnl`` on closing rows. A trade is open exactly when the last signal was BUY, so no loop is needed.
    """
    signal = F.col("signal")
    flagged = signals.withColumn("was_open", _previous_signal(window).eqNullSafe(BUY))
    new_entry = F.when((signal == BUY) & ~F.col("was_open"), F.struct(*entry))
    with_trades = flagged.withColumns(
        {
            "closes": signal.eqNullSafe(SELL) & F.col("was_open"),
            "entry": F.last(new_entry, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    return with_trades.withColumn(
        "pnl", F.expr("if(closes, price - entry.price, NULL)")
    ).drop("was_open")


def walk_log(priced_log: DataFrame) -> DataFrame:
    """Apply ``walk_signals`` to a possibly skewed log, dropping no-op rows but always keeping a ticker's last row.

    On one ``final`` row per ticker, ``holding`` is the entry row of the open position, if there is one.
    """
    signal = F.when(F.col("signal").isin(BUY, SELL), F.col("signal"))
    signals = (
        priced_log.filter("ticker IS NOT NULL")
        .select("ticker", *LOG_ROW)
        .withColumn("signal", signal)
    )
    return walk_blocks(LOG_ORDER.cut(signals))


def walk_blocks(blocks: DataFrame) -> DataFrame:
    """Simulate trades over a log that is partitioned into blocks.

    Any SELL leaves a ticker flat, so the trades between its first and last SELL in a block do not depend
    on other blocks, and those rows get their own window partition (``lane``). At most four rows per block
    remain, and only those are shuffled to the ticker's shared partition, where ``lane`` is null.
    """
    signal = F.col("signal")
    block_window = LOG_ORDER.within("block")
    lane_window = LOG_ORDER.within("lane")
    preceding_sells, total_sells = (
        F.count_if(signal == SELL).over(
            block_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for end in (-1, Window.unboundedFollowing)
    )
    signal_changed = signal.isNotNull() & ~signal.eqNullSafe(
        _previous_signal(block_window)
    )
    routing_cols = {
        "needed": signal_changed | F.lead("ticker").over(block_window).isNull(),
        "lane": F.when(
            (preceding_sells > 0) & (preceding_sells < total_sells), F.col("block")
        ),
    }
    pruned = blocks.withColumns(routing_cols).filter("needed")
    is_open = F.coalesce(signal, _previous_signal(lane_window)) == BUY
    return walk_signals(pruned, lane_window, entry=LOG_ROW).select(
        "ticker",
        *LOG_ROW,
        "closes",
        "entry",
        "pnl",
        (F.col("lane").isNull() & F.lead("ticker").over(lane_window).isNull()).alias(
            "final"
        ),
        F.when(is_open, F.col("entry")).alias("holding"),
    )


def closed_trades(trade_log: DataFrame, *kept: str) -> DataFrame:
    """Return one row per closed trade from ``walk_log``. Trades with a null price are kept, with a null PnL."""
    return trade_log.filter("closes").selectExpr(
        "ticker",
        "entry.row_id AS entry_row_id",
        "entry.date AS entry_date",
        "entry.price AS entry_price",
        "row_id AS exit_row_id",
        "date AS exit_date",
        "price AS exit_price",
        "pnl",
        *kept,
    )


def open_positions(trade_log: DataFrame, latest_bars: DataFrame) -> DataFrame:
    """Return the open positions from ``walk_log``, marked to market at the close from ``summarize_latest_bars``."""
    positions = trade_log.filter("final AND holding IS NOT NULL").selectExpr(
        "ticker",
        "holding.row_id AS entry_row_id",
        "holding.date AS entry_date",
        "holding.price AS entry_price",
    )
    priced_positions = positions.join(
        latest_bars.select("ticker", "last_date", "last_close"), "ticker", "left"
    )
    return priced_positions.withColumn(
        "open_pnl", F.col("last_close") - F.col("entry_price")
    )


def win_ratio_pct(wins: str = "wins", trades: str = "trades") -> Column:
    """Return the percentage of winning trades, or 0 if there are no trades."""
    return F.expr(f"coalesce(try_divide(100 * {wins}, {trades}), 0) AS win_ratio_pct")


def trade_totals() -> list[Column]:
    """Return the ``trades``, ``wins`` and ``pnl`` aggregates for a trade log. Zero and null PnL are not wins."""
    agg_exprs = (
        "count_if(closes) AS trades",
        "count_if(pnl > 0) AS wins",
        "coalesce(sum(pnl), 0) AS pnl",
    )
    return [F.expr(expr) for expr in agg_exprs]


def ticker_performance(trade_log: DataFrame) -> DataFrame:
    """Return each ticker's trade count, wins, PnL and win ratio; all 0 if it has no closed trades."""
    return trade_log.groupBy("ticker").agg(*trade_totals()).select("*", win_ratio_pct())


def pnl_summary(performance: DataFrame) -> DataFrame:
    """Aggregate ``ticker_performance`` into one row of totals, or no rows if no trade closed."""
    totals = performance.selectExpr(
        "sum(trades) AS total_trades", "sum(wins) AS wins", "sum(pnl) AS total_pnl"
    )
    return totals.filter("total_trades > 0").select(
        "total_trades", "total_pnl", win_ratio_pct(trades="total_trades")
    )


def pnl_history(trade_log: DataFrame) -> DataFrame:
    """Return daily and cumulative totals from ``walk_log`` for each date on which a trade closed."""
    daily_totals = (
        trade_log.filter("closes AND date IS NOT NULL")
        .groupBy("date")
        .agg(*trade_totals())
    )
    amounts = {f"total_{name}": F.col(name) for name in ("trades", "wins", "pnl")}
    return with_running_totals(
        daily_totals, Ordering(keys=(), order=("date",)), amounts
    ).select(
        F.col("date").alias("exit_date"),
        F.col("trades").alias("day_trades"),
        F.col("pnl").alias("day_pnl"),
        "total_trades",
        "total_pnl",
        win_ratio_pct("total_wins", "total_trades"),
    )
