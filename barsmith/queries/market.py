"""Trading rule backtests and market-wide analytics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import backtests, features, market
from barsmith.operators.trades import ticker_performance
from barsmith.queries.bars import (
    AS_OF,
    CLEAN_BARS_SQL,
    SCAN_BARS_SQL,
    clean_bars,
    scan_bars,
)
from barsmith.queries.indicators import (
    FEATURE_TABLE_SQL,
    FEATURES_SQL_TEMPLATE,
    RULE_SIGNALS_SQL,
    feature_table,
)
from barsmith.queries.trades import PERFORMANCE_SQL_TEMPLATE, POSITIONS_SQL_TEMPLATE
from barsmith.sources.inputs import read_table


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_rule_signals(clean_bars(spark, data_dir))


def rule_win_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule over each ticker's full history and return its PnL and win ratio."""
    return ticker_performance(backtests.trade_rule(_signals(spark, data_dir)))


RULE_LOG_SQL = f"""
SELECT ticker, date, 0 AS row_id, 0 AS run_id, close AS price,
       CASE WHEN buy_signal THEN 'BUY' WHEN sell_signal THEN 'SELL' END AS signal
FROM ({FEATURE_TABLE_SQL})
"""
RULE_WIN_RATIO_SQL = PERFORMANCE_SQL_TEMPLATE.format(log=RULE_LOG_SQL)


def rule_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed trades from the rule backtest, with entry, exit and PnL."""
    return backtests.rule_trades(_signals(spark, data_dir))


RULE_TRADES_SQL = f"""
SELECT ticker, entry_date, entry_price, exit_date, exit_price, pnl
FROM ({POSITIONS_SQL_TEMPLATE.format(log=RULE_LOG_SQL)}) WHERE closed
"""


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market-wide backtest results for the strict, relaxed and default RSI thresholds."""
    return backtests.threshold_sweep(_signals(spark, data_dir))


RULE_THRESHOLD_SWEEP_SQL = f"""
WITH fired AS MATERIALIZED (
    SELECT struct_pack(symbol := ticker, buy_below) AS ticker, buy_below, date, 0 AS row_id, 0 AS run_id,
           close AS price,
           CASE WHEN rsi < buy_below AND ema20 > ema50 THEN 'BUY'
                WHEN rsi > 100 - buy_below AND ema20 < ema50 THEN 'SELL' END AS signal
    FROM (SELECT *, unnest([30, 35, 40]) AS buy_below FROM ({FEATURE_TABLE_SQL}))),
traded AS ({PERFORMANCE_SQL_TEMPLATE.format(log="FROM fired")})
SELECT l.buy_below, 100 - l.buy_below AS sell_above,
       (SELECT count(*) FROM fired f WHERE f.buy_below = l.buy_below AND signal = 'BUY') AS buy_signals,
       (SELECT count(*) FROM fired f WHERE f.buy_below = l.buy_below AND signal = 'SELL') AS sell_signals,
       coalesce(sum(t.trades), 0)::BIGINT AS trades, coalesce(sum(t.wins), 0)::BIGINT AS wins,
       coalesce(sum(t.pnl), 0) AS pnl, coalesce(100 * sum(t.wins) / nullif(sum(t.trades), 0), 0) AS win_ratio_pct
FROM (SELECT unnest([30, 35, 40]) AS buy_below) l LEFT JOIN traded t ON t.ticker.buy_below = l.buy_below
GROUP BY l.buy_below
"""


def logged_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-bar hit rate of logged signals with the accuracy their models reported."""
    return backtests.signal_outcomes(
        read_table(spark, data_dir, "trade_log"), _signals(spark, data_dir)
    )


LOG_ROW_OUTCOMES_SQL = f"""
WITH dated AS (
    SELECT *, if(try_cast(date AS DATE)::VARCHAR = date AND length(date) = 10, try_cast(date AS DATE), NULL) AS day
    FROM trade_log WHERE ticker IS NOT NULL AND signal IN ('BUY', 'SELL'))
SELECT l.ticker, l.signal, l.accuracy, arg_min(if(l.signal = 'BUY', buy_signal, sell_signal), s.date) AS hit
FROM dated l LEFT JOIN ({RULE_SIGNALS_SQL}) s ON s.ticker = l.ticker AND s.date > l.day
GROUP BY l.row_id, l.ticker, l.signal, l.accuracy
"""
LOGGED_SIGNAL_OUTCOMES_SQL = f"""
SELECT ticker, signal, count(*) AS logged, count(hit) AS checked, count(*) FILTER (hit) AS hits,
       hits / nullif(checked, 0) AS hit_rate,
       avg(accuracy) FILTER (hit IS NOT NULL AND NOT isnan(accuracy)) AS mean_accuracy
FROM ({LOG_ROW_OUTCOMES_SQL}) GROUP BY ticker, signal
"""


def alert_gate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert hit rates across model accuracy thresholds."""
    return backtests.alert_gate_sweep(
        read_table(spark, data_dir, "trade_log"), _signals(spark, data_dir)
    )


ALERT_GATE_SWEEP_SQL = f"""
WITH gated AS (
    SELECT *, accuracy > accuracy_above AND NOT isnan(accuracy) AS alerted
    FROM (SELECT *, unnest([0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS accuracy_above FROM ({LOG_ROW_OUTCOMES_SQL})))
SELECT signal, accuracy_above, count(*) FILTER (alerted) AS alerts, count(hit) FILTER (alerted) AS checked,
       count(*) FILTER (alerted AND hit) AS hits, hits / nullif(checked, 0) AS hit_rate
FROM gated GROUP BY signal, accuracy_above
"""


def backfill_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each day's rule signals using the 48-month lookback window ending on that day."""
    return backtests.backfill_daily_signals(clean_bars(spark, data_dir))


BACKFILL_DAILY_SIGNALS_SQL = f"""
WITH changes AS (
    SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change FROM ({CLEAN_BARS_SQL})),
lookbacks AS (
    SELECT ticker, date,
           count(*) OVER lookback - (min(date) OVER lookback = date - INTERVAL 48 MONTH)::INTEGER AS lookback_bars,
           list(close) OVER lookback AS closes, list(sign(change) * volume) OVER lookback AS flows,
           avg(greatest(change, 0)) OVER w14 / (avg(greatest(-change, 0)) OVER w14 + 1e-10) AS strength
    FROM changes
    WINDOW lookback AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 48 MONTH PRECEDING),
           w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)),
measured AS (
    SELECT ticker, date, lookback_bars, if(lookback_bars > 14, 100 - 100 / (1 + strength), NULL) AS rsi,
           list_reduce(closes[-lookback_bars:], lambda e, x: e + (x - e) * 2 / 21) AS ema20,
           list_reduce(closes[-lookback_bars:], lambda e, x: e + (x - e) * 2 / 51) AS ema50,
           coalesce(list_sum(flows[-lookback_bars:][2:]), 0)::DOUBLE AS obv
    FROM lookbacks)
SELECT *, coalesce(rsi < 40 AND ema20 > ema50, false) AS buy_signal,
          coalesce(rsi > 60 AND ema20 < ema50, false) AS sell_signal
FROM measured
"""


def latest_signal_screen(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Return each watchlist ticker's latest momentum, trend, rule signal and overbought/oversold status."""
    return market.signal_screen(
        features.feature_table(scan_bars(spark, data_dir, as_of))
    )


LATEST_SIGNAL_SCREEN_SQL = f"""
SELECT ticker, date, close, rsi, ema20, ema50, adx, obv,
       CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi > 70 THEN 'overbought' WHEN rsi >= 30 THEN 'neutral' END AS zone,
       CASE WHEN buy_signal THEN 'BUY' WHEN sell_signal THEN 'SELL' END AS signal
FROM ({FEATURES_SQL_TEMPLATE.format(bars=SCAN_BARS_SQL)}) QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""


def monthly_signal_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers that traded, signalled buy and signalled sell in each month."""
    return market.monthly_breadth(_signals(spark, data_dir))


MONTHLY_SIGNAL_BREADTH_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, count(*) AS bar_count,
       count(*) FILTER (buy_signal) AS buy_signals, count(*) FILTER (sell_signal) AS sell_signals,
       count(DISTINCT ticker) AS tickers, count(DISTINCT ticker) FILTER (buy_signal) AS buy_tickers,
       count(DISTINCT ticker) FILTER (sell_signal) AS sell_tickers
FROM ({RULE_SIGNALS_SQL}) GROUP BY month
"""


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles per feature and year, to detect drift and outliers."""
    return market.feature_quantiles(feature_table(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 1-, 5- and 10-bar forward returns after rule signals with the market average on the same dates."""
    return market.forward_returns(_signals(spark, data_dir))


SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH moves AS (
    SELECT date, horizon, close, CASE WHEN buy_signal THEN 'BUY' WHEN sell_signal THEN 'SELL' ELSE 'NONE' END AS signal,
           lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date) AS later
    FROM ({FEATURE_TABLE_SQL}), (VALUES (1), (5), (10)) AS horizons(horizon)),
counted AS (
    SELECT *, later / close - 1 AS gain, gain - avg(gain) OVER (PARTITION BY date, horizon) AS excess
    FROM moves WHERE close != 0 AND later IS NOT NULL)
SELECT year(date)::INTEGER AS year, signal, horizon, count(*) AS bar_count, count(*) FILTER (later > close) AS rises,
       count(*) FILTER (later < close) AS falls, avg(gain) AS mean_return, avg(excess) AS mean_excess
FROM counted GROUP BY ALL
"""
