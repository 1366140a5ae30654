"""Trade and profit and loss (PnL) queries over the trade log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import equity, trades
from barsmith.plans.publishing import report_performance
from barsmith.plans.results import WIN_RATIO, Results
from barsmith.queries.bars import CLEAN_BARS_SQL, LATEST_BAR_SQL, clean_bars, latest_bar
from barsmith.sources.folders import create_scratch_folder
from barsmith.sources.inputs import read_table


def _read_priced_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.with_prices(read_table(spark, data_dir, "trade_log"))


def _log_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.walk_log(_read_priced_log(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric price from each log row's free-form text."""
    return _read_priced_log(spark, data_dir).select("row_id", "price")


PRICED_LOG_SQL = r"SELECT *, try_cast(regexp_extract(close, '[0-9]+\.[0-9]+') AS DOUBLE) AS price FROM trade_log"
PARSE_PRICE_SQL = f"SELECT row_id, price FROM ({PRICED_LOG_SQL})"


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each ticker's log rows by date, then by append order."""
    ordered = trades.order_log(
        read_table(spark, data_dir, "trade_log").drop("close", "accuracy", "note")
    )
    return ordered.select("row_id", "ticker", "position", "date", "signal")


ORDER_LOG_SQL = """
SELECT row_id, ticker, row_number() OVER (PARTITION BY ticker ORDER BY date NULLS LAST, row_id) AS position,
       date, signal
FROM trade_log WHERE ticker IS NOT NULL
"""


def pair_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair logged signals into closed long trades and compute their PnL."""
    return trades.closed_trades(_log_with_positions(spark, data_dir))


# Split each ticker's log into segments after every SELL. The first BUY in a segment, if any, opens a position.
POSITIONS_SQL_TEMPLATE = """
SELECT ticker, entry.row_id AS entry_row_id, entry.date AS entry_date, entry.price AS entry_price,
       sale.row_id AS exit_row_id, sale.date AS exit_date, sale.price AS exit_price,
       sale.price - entry.price AS pnl, sale IS NOT NULL AS closed
FROM (SELECT ticker, arg_min(fields, place) FILTER (signal = 'BUY') AS entry,
             arg_min(fields, place) FILTER (signal = 'SELL') AS sale
      FROM (SELECT *, struct_pack(row_id, date, price) AS fields, row_number() OVER log AS place,
                   count(*) FILTER (signal = 'SELL')
                       OVER (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sales
            FROM ({log}) WHERE ticker IS NOT NULL
            WINDOW log AS (PARTITION BY ticker ORDER BY date NULLS LAST, row_id NULLS LAST, run_id))
      GROUP BY ticker, sales)
WHERE entry IS NOT NULL
"""
POSITIONS_SQL = POSITIONS_SQL_TEMPLATE.format(log=PRICED_LOG_SQL)
PAIR_TRADES_SQL = f"SELECT * EXCLUDE (closed) FROM ({POSITIONS_SQL}) WHERE closed"

PERFORMANCE_SQL_TEMPLATE = f"""
WITH signals AS MATERIALIZED ({{log}})
SELECT ticker, count(*) FILTER (closed) AS trades, count(*) FILTER (p.pnl > 0) AS wins,
       coalesce(sum(p.pnl), 0) AS pnl, 100 * wins / greatest(trades, 1) AS win_ratio_pct
FROM (SELECT DISTINCT ticker FROM signals WHERE ticker IS NOT NULL)
LEFT JOIN ({POSITIONS_SQL_TEMPLATE.format(log="FROM signals")}) p USING (ticker)
GROUP BY ticker
"""
TICKER_PERFORMANCE_SQL = PERFORMANCE_SQL_TEMPLATE.format(log=PRICED_LOG_SQL)


def win_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of winning trades for each ticker in the log."""
    return trades.ticker_performance(_log_with_positions(spark, data_dir)).select(
        "ticker", "win_ratio_pct"
    )


WIN_RATIO_SQL = f"SELECT ticker, win_ratio_pct FROM ({TICKER_PERFORMANCE_SQL})"


def pnl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count, total PnL and win ratio for the whole log, or no rows if no trade has closed."""
    return trades.pnl_summary(
        _log_with_positions(spark, data_dir).agg(*trades.trade_totals())
    )


PNL_SUMMARY_SQL = f"""
SELECT count(*) AS total_trades, coalesce(sum(pnl), 0) AS total_pnl,
       100 * count(*) FILTER (pnl > 0) / count(*) AS win_ratio_pct
FROM ({PAIR_TRADES_SQL}) HAVING count(*) > 0
"""


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-ticker and overall performance, and return each ticker's row with the overall totals."""
    results = Results(spark, create_scratch_folder(spark, "performance"))
    batch = results.next_batch()
    report_performance(results, _read_priced_log(spark, data_dir), batch)
    summary = (
        results.summary_pnl.read([batch])
        .drop("batch")
        .withColumnRenamed("win_ratio_pct", "total_win_ratio_pct")
    )
    totals = summary.select(F.struct("*")).scalar()
    return (
        results.win_ratio.read([batch])
        .withColumn("totals", totals)
        .select(*WIN_RATIO, "totals.*")
    )


PERFORMANCE_REPORT_SQL = f"""
SELECT *, nullif(sum(trades) OVER (), 0)::BIGINT AS total_trades,
       if(sum(trades) OVER () > 0, sum(pnl) OVER (), NULL) AS total_pnl,
       100 * sum(wins) OVER () / nullif(sum(trades) OVER (), 0) AS total_win_ratio_pct
FROM ({TICKER_PERFORMANCE_SQL})
"""


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions still open at the end of the log, marked to market at each ticker's latest close."""
    return trades.open_positions(
        _log_with_positions(spark, data_dir), latest_bar(spark, data_dir)
    )


OPEN_POSITIONS_SQL = f"""
SELECT ticker, entry_row_id, entry_date, entry_price, last_date, last_close, last_close - entry_price AS open_pnl
FROM ({POSITIONS_SQL}) LEFT JOIN ({LATEST_BAR_SQL}) USING (ticker) WHERE NOT closed
"""


def pnl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative PnL summary as of each date on which a trade closed."""
    return trades.pnl_history(_log_with_positions(spark, data_dir))


PNL_HISTORY_SQL = f"""
SELECT exit_date, day_trades, day_pnl, (sum(day_trades) OVER so_far)::BIGINT AS total_trades,
       sum(day_pnl) OVER so_far AS total_pnl,
       100 * sum(day_wins) OVER so_far / sum(day_trades) OVER so_far AS win_ratio_pct
FROM (SELECT exit_date, count(*) AS day_trades, coalesce(sum(pnl), 0) AS day_pnl, count(*) FILTER (pnl > 0) AS day_wins
      FROM ({PAIR_TRADES_SQL}) WHERE exit_date IS NOT NULL GROUP BY exit_date)
WINDOW so_far AS (ORDER BY exit_date)
"""


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity (realized plus unrealized PnL) and drawdown for the logged trades at each daily close."""
    return equity.equity_curve(
        _log_with_positions(spark, data_dir), clean_bars(spark, data_dir)
    )


PARSE_DATE_SQL_TEMPLATE = """
if(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0} >= '0001', try_cast({0} AS DATE), NULL)"""
EQUITY_CURVE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
trades AS (
    SELECT ticker, entry_price, pnl, {PARSE_DATE_SQL_TEMPLATE.format("entry_date")} AS entered,
           if(closed, {PARSE_DATE_SQL_TEMPLATE.format("exit_date")}, NULL) AS exited
    FROM ({POSITIONS_SQL})
    WHERE entered IS NOT NULL AND entry_price IS NOT NULL AND (NOT closed OR (exited IS NOT NULL AND pnl IS NOT NULL))),
days AS (
    SELECT date FROM clean UNION SELECT entered FROM trades UNION SELECT exited FROM trades WHERE exited IS NOT NULL),
held AS (
    SELECT h.date, count(*) AS open_trades, sum(if(clean.date >= entered, close - entry_price, 0)) AS open_pnl
    FROM (FROM days JOIN trades ON date >= entered AND date < coalesce(exited, 'infinity')) h
    ASOF LEFT JOIN clean ON clean.ticker = h.ticker AND clean.date <= h.date GROUP BY h.date),
totals AS (
    SELECT date, coalesce(open_trades, 0) AS open_trades, coalesce(open_pnl, 0) AS open_pnl,
           (SELECT coalesce(sum(pnl), 0) FROM trades WHERE exited <= days.date) AS closed_pnl
    FROM days LEFT JOIN held USING (date))
SELECT *, open_pnl + closed_pnl AS equity, greatest(0, max(equity) OVER (ORDER BY date)) - equity AS drawdown
FROM totals
"""
