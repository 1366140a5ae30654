"""Compute indicators, rule signals and next-bar labels for every bar of every series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.distribution import repartition_if_large
from barsmith.functions import indicators
from barsmith.functions.rules import (
    DEFAULT_THRESHOLDS,
    TREND_SPANS,
    Thresholds,
    rule_formulas,
)
from barsmith.functions.windows import POSITION, Indicator, combine_indicators, lead

# Model input columns, in feature vector order.
FEATURES = (
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "stoch_k",
    "stoch_d",
    "roc",
    "williams_r",
    "ema10",
    "ema20",
    "ema50",
    "adx",
    "bb_upper",
    "bb_lower",
    "bb_percent",
    "atr",
    "obv",
    "cmf",
    "return_1d",
    "return_5d",
    "volatility_10d",
    "zscore_close",
)
SIGNALS = ("buy_signal", "sell_signal")
LABELS = ("buy_signal_future", "sell_signal_future")

BY_TICKER = ("ticker",)

RULE_INPUTS = combine_indicators(indicators.rsi(), *map(indicators.ema, TREND_SPANS))
ALL_FEATURES = combine_indicators(
    RULE_INPUTS,
    indicators.macd(),
    indicators.stochastic(),
    indicators.roc(),
    indicators.williams_r(),
    indicators.ema(10),
    indicators.adx(),
    indicators.bollinger(),
    indicators.atr(),
    indicators.obv(),
    indicators.cmf(),
    indicators.returns(1),
    indicators.returns(5),
    indicators.volatility(),
    indicators.zscore(),
)


def with_indicators(
    bars: DataFrame,
    *indicator_specs: Indicator,
    keys: Sequence[str] = BY_TICKER,
    order: str = "date",
    placed: bool = False,
) -> DataFrame:
    """Add the columns of the given indicators to clean bars, with a single shuffle by ``keys``.

    Set ``placed`` to skip repartitioning when each series is already in a single, suitably sized partition.
    """
    quoted_keys = [f"`{key}`" for key in keys]
    window_args = {"keys": ", ".join(quoted_keys), "order": f"`{order}`"}
    if not placed:
        bars = repartition_if_large(bars, *quoted_keys)
    passes = [
        columns for columns in combine_indicators(POSITION, *indicator_specs) if columns
    ]
    for columns in passes:
        bars = bars.withColumns(
            {
                name: F.expr(formula.format(**window_args))
                for name, formula in columns.items()
            }
        )
    return bars.drop(
        *(name for columns in passes for name in columns if name.startswith("_"))
    )


def signals(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Indicator:
    """Build an indicator for the buy and sell rule signals, including the RSI and moving averages they depend on."""
    return combine_indicators(RULE_INPUTS, Indicator(finals=rule_formulas(thresholds)))


def next_bar_labels(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Indicator:
    """Build 0/1 labels from the next bar's rule signals. The last bar has no next bar and defaults to 0."""
    rules = rule_formulas(thresholds)
    labels = {
        label: lead(f"int({rules[signal]})", default="0")
        for label, signal in zip(LABELS, SIGNALS)
    }
    return combine_indicators(RULE_INPUTS, Indicator(finals=labels))


def with_rule_signals(
    bars: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the ``signals`` columns to clean bars."""
    return with_indicators(bars, signals(thresholds))


def feature_table(
    bars: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keys: Sequence[str] = BY_TICKER,
    placed: bool = False,
) -> DataFrame:
    """Add all ``FEATURES``, ``SIGNALS`` and ``LABELS`` to clean bars. Warm-up rows are kept and contain nulls."""
    features = with_indicators(
        bars,
        ALL_FEATURES,
        signals(thresholds),
        next_bar_labels(thresholds),
        keys=keys,
        placed=placed,
    )
    return features.selectExpr(
        *(f"`{name}`" for name in (*bars.columns, *FEATURES, *SIGNALS, *LABELS))
    )
