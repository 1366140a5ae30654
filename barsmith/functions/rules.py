"""The trading rule: buy when oversold in an uptrend, sell when overbought in a downtrend."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signal values used in the trade log, and the sides that models are trained for.
BUY, SELL = "BUY", "SELL"
BUY_SIDE, SELL_SIDE = SIDES = ("Buy", "Sell")


class Thresholds(NamedTuple):
    """Oversold and overbought RSI thresholds, given as numbers or column names."""

    buy_below: float | str
    sell_above: float | str


# RSI thresholds for the standard zones, the fallback labels and the trading rule, respectively.
STRICT_THRESHOLDS = Thresholds(30, 70)
RELAXED_THRESHOLDS = Thresholds(35, 65)
DEFAULT_THRESHOLDS = Thresholds(40, 60)

# Spans of the short and long EMAs that are compared to determine the trend direction.
TREND_SPANS = (20, 50)


def rule_formulas(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, str]:
    """Return SQL for ``buy_signal`` and ``sell_signal`` from ``rsi``, ``ema20`` and ``ema50``; false if RSI is null."""
    short_span, long_span = TREND_SPANS
    return {
        "buy_signal": f"coalesce(rsi < {thresholds.buy_below} AND ema{short_span} > ema{long_span}, false)",
        "sell_signal": f"coalesce(rsi > {thresholds.sell_above} AND ema{short_span} < ema{long_span}, false)",
    }


def rule_signals(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return the ``rule_formulas`` as Column expressions."""
    return {
        name: F.expr(formula) for name, formula in rule_formulas(thresholds).items()
    }


def signal_name(is_buy: Column, is_sell: Column) -> Column:
    """Return ``BUY`` if ``is_buy`` is true, else ``SELL`` if ``is_sell`` is true, else null."""
    return F.when(is_buy, BUY).when(is_sell, SELL)


def rsi_zone(thresholds: Thresholds = STRICT_THRESHOLDS) -> Column:
    """Classify ``rsi`` as ``oversold``, ``overbought`` or ``neutral``; null if RSI is null."""
    rsi = F.col("rsi")
    return (
        F.when(rsi < thresholds.buy_below, "oversold")
        .when(rsi > thresholds.sell_above, "overbought")
        .when(rsi.isNotNull(), "neutral")
    )
