"""Technical indicators, rule signals and labels computed from each ticker's cleaned bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions import indicators
from barsmith.functions.windows import Indicator
from barsmith.operators import features
from barsmith.queries.bars import CLEAN_BARS_SQL, clean_bars
from barsmith.sources.schemas import BAR_KEY, BAR_VALUES


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its 22 features, buy and sell signals, and next-bar labels."""
    return features.feature_table(clean_bars(spark, data_dir))


FEATURES_SQL_TEMPLATE = """
WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER series AS n,
           close - lag(close) OVER series AS change,
           high - lag(high) OVER series AS rise,
           lag(low) OVER series - low AS fall,
           greatest(high - low, abs(high - lag(close) OVER series), abs(low - lag(close) OVER series)) AS tr,
           close / nullif(lag(close) OVER series, 0) - 1 AS return_1d,
           close / nullif(lag(close, 5) OVER series, 0) - 1 AS return_5d,
           (close / nullif(lag(close, 10) OVER series, 0) - 1) * 100 AS roc
    FROM ({bars}) WINDOW series AS (PARTITION BY ticker ORDER BY date)),
averages(ticker, n, ema10, ema12, ema20, ema26, ema50) AS (
    SELECT ticker, n, close, close, close, close, close FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n, ema10 + (close - ema10) * 2 / 11, ema12 + (close - ema12) * 2 / 13,
           ema20 + (close - ema20) * 2 / 21, ema26 + (close - ema26) * 2 / 27, ema50 + (close - ema50) * 2 / 51
    FROM averages a JOIN numbered b ON b.ticker = a.ticker AND b.n = a.n + 1),
trends AS MATERIALIZED (SELECT *, ema12 - ema26 AS macd FROM averages),
smoothed(ticker, n, macd_signal) AS (
    SELECT ticker, n, macd FROM trends WHERE n = 1
    UNION ALL
    SELECT t.ticker, t.n, macd_signal + (macd - macd_signal) * 2 / 10
    FROM smoothed s JOIN trends t ON t.ticker = s.ticker AND t.n = s.n + 1),
rolled AS (
    SELECT *, avg(greatest(change, 0)) OVER w14 AS gain, avg(greatest(-change, 0)) OVER w14 AS loss,
           min(low) OVER w14 AS lo, max(high) OVER w14 AS hi, avg(tr) OVER w14 AS mean_range,
           100 * sum(if(rise > fall AND rise > 0, rise, 0)) OVER w14 / (avg(tr) OVER w14 + 1e-10) AS up,
           100 * sum(if(fall > rise AND fall > 0, fall, 0)) OVER w14 / (avg(tr) OVER w14 + 1e-10) AS down,
           if(min(close) OVER w20 = max(close) OVER w20, close, avg(close) OVER w20) AS m,
           if(min(close) OVER w20 = max(close) OVER w20, 0, stddev_samp(close) OVER w20) AS s,
           sum(((close - low) - (high - close)) / (high - low + 1e-10) * volume) OVER w20
               / (sum(volume) OVER w20 + 1e-10) AS flow,
           if(count(return_1d) OVER w10 = 10, stddev_samp(return_1d) OVER w10, NULL) AS volatility_10d
    FROM numbered
    WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING),
           w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING),
           w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)),
measured AS (
    SELECT ticker, date, open, high, low, close, volume,
           if(n > 14, 100 - 100 / (1 + gain / (loss + 1e-10)), NULL) AS rsi,
           macd, macd_signal, macd - macd_signal AS macd_hist,
           if(n > 13, 100 * (close - lo) / (hi - lo + 1e-10), NULL) AS stoch_k,
           if(n > 15, avg(100 * (close - lo) / (hi - lo + 1e-10)) OVER w3, NULL) AS stoch_d,
           roc,
           if(n > 13, -100 * (hi - close) / (hi - lo + 1e-10) + 0, NULL) AS williams_r,
           ema10, ema20, ema50,
           if(n > 26, avg(100 * abs(up - down) / (up + down + 1e-10)) OVER w14, NULL) AS adx,
           if(n > 19, m + 2 * s, NULL) AS bb_upper,
           if(n > 19, m - 2 * s, NULL) AS bb_lower,
           (close - bb_lower) / (bb_upper - bb_lower + 1e-10) AS bb_percent,
           if(n > 13, mean_range, NULL) AS atr,
           CAST(sum(coalesce(sign(change), 0) * volume) OVER (PARTITION BY ticker ORDER BY date) AS DOUBLE) AS obv,
           if(n > 19, flow, NULL) AS cmf,
           return_1d, return_5d, volatility_10d,
           if(n > 19, (close - m) / (s + 1e-10), NULL) AS zscore_close
    FROM rolled JOIN trends USING (ticker, n) JOIN smoothed USING (ticker, n)
    WINDOW w3 AS (PARTITION BY ticker ORDER BY date ROWS 2 PRECEDING),
           w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)),
signalled AS (
    SELECT *, coalesce(rsi < 40 AND ema20 > ema50, false) AS buy_signal,
              coalesce(rsi > 60 AND ema20 < ema50, false) AS sell_signal
    FROM measured)
SELECT *, lead(buy_signal::INTEGER, 1, 0) OVER series AS buy_signal_future,
          lead(sell_signal::INTEGER, 1, 0) OVER series AS sell_signal_future
FROM signalled WINDOW series AS (PARTITION BY ticker ORDER BY date)
"""
FEATURE_TABLE_SQL = FEATURES_SQL_TEMPLATE.format(bars=CLEAN_BARS_SQL)


def _compute_indicators(
    spark: SparkSession, data_dir: str, *indicator_specs: Indicator
) -> DataFrame:
    return features.with_indicators(clean_bars(spark, data_dir), *indicator_specs).drop(
        *BAR_VALUES
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return _compute_indicators(spark, data_dir, indicators.rsi())


RSI_SQL = f"SELECT ticker, date, rsi FROM ({FEATURE_TABLE_SQL})"


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 10, 20 and 50."""
    return _compute_indicators(
        spark, data_dir, indicators.ema(10), indicators.ema(20), indicators.ema(50)
    )


EMA_SQL = f"SELECT ticker, date, ema10, ema20, ema50 FROM ({FEATURE_TABLE_SQL})"


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average convergence/divergence (12, 26, 9): MACD line, signal line and histogram."""
    return _compute_indicators(spark, data_dir, indicators.macd())


MACD_SQL = (
    f"SELECT ticker, date, macd, macd_signal, macd_hist FROM ({FEATURE_TABLE_SQL})"
)


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator (%K) and its 3-bar moving average (%D)."""
    return _compute_indicators(spark, data_dir, indicators.stochastic())


STOCHASTIC_SQL = f"SELECT ticker, date, stoch_k, stoch_d FROM ({FEATURE_TABLE_SQL})"


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Williams %R: the close minus the 14-bar high, as a percentage of the 14-bar range."""
    return _compute_indicators(spark, data_dir, indicators.williams_r())


WILLIAMS_R_SQL = f"SELECT ticker, date, williams_r FROM ({FEATURE_TABLE_SQL})"


def roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar rate of change (ROC) of the close, as a percentage."""
    return _compute_indicators(spark, data_dir, indicators.roc())


ROC_SQL = f"SELECT ticker, date, roc FROM ({FEATURE_TABLE_SQL})"


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range: each bar's high-low range, including any gap from the previous close."""
    return _compute_indicators(spark, data_dir, indicators.true_range())


TRUE_RANGE_SQL = f"""
SELECT ticker, date, greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM ({CLEAN_BARS_SQL}))
"""


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average true range (ATR)."""
    return _compute_indicators(spark, data_dir, indicators.atr())


ATR_SQL = f"SELECT ticker, date, atr FROM ({FEATURE_TABLE_SQL})"


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average directional index (ADX), a measure of trend strength in either direction."""
    return _compute_indicators(spark, data_dir, indicators.adx())


ADX_SQL = f"SELECT ticker, date, adx FROM ({FEATURE_TABLE_SQL})"


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations) and %B."""
    return _compute_indicators(spark, data_dir, indicators.bollinger())


BOLLINGER_SQL = (
    f"SELECT ticker, date, bb_upper, bb_lower, bb_percent FROM ({FEATURE_TABLE_SQL})"
)


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV): cumulative volume, signed by the change in the close."""
    return _compute_indicators(spark, data_dir, indicators.obv())


OBV_SQL = f"SELECT ticker, date, obv FROM ({FEATURE_TABLE_SQL})"


def cmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Chaikin money flow (CMF), a measure of volume-weighted buying pressure."""
    return _compute_indicators(spark, data_dir, indicators.cmf())


CMF_SQL = f"SELECT ticker, date, cmf FROM ({FEATURE_TABLE_SQL})"


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-bar and 5-bar close-to-close returns."""
    return _compute_indicators(
        spark, data_dir, indicators.returns(1), indicators.returns(5)
    )


RETURNS_SQL = f"SELECT ticker, date, return_1d, return_5d FROM ({FEATURE_TABLE_SQL})"


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of 1-bar returns over a rolling 10-bar window."""
    return _compute_indicators(spark, data_dir, indicators.volatility())


VOLATILITY_SQL = f"SELECT ticker, date, volatility_10d FROM ({FEATURE_TABLE_SQL})"


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of the close over a rolling 20-bar window."""
    return _compute_indicators(spark, data_dir, indicators.zscore())


ZSCORE_SQL = f"SELECT ticker, date, zscore_close FROM ({FEATURE_TABLE_SQL})"


def rule_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that are oversold in an uptrend (buy) or overbought in a downtrend (sell)."""
    return _compute_indicators(spark, data_dir, features.signals()).select(
        *BAR_KEY, *features.SIGNALS
    )


RULE_SIGNALS_SQL = (
    f"SELECT ticker, date, buy_signal, sell_signal FROM ({FEATURE_TABLE_SQL})"
)


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with the next bar's rule signals, which are the models' prediction targets."""
    return _compute_indicators(spark, data_dir, features.next_bar_labels()).select(
        *BAR_KEY, *features.LABELS
    )


NEXT_BAR_LABELS_SQL = f"SELECT ticker, date, buy_signal_future, sell_signal_future FROM ({FEATURE_TABLE_SQL})"
