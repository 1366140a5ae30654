"""Test indicators against hand-calculated values, reference implementations and invariants."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.functions import indicators
from barsmith.functions.rules import Thresholds
from barsmith.operators.datasets import HAS_ALL_FEATURES
from barsmith.operators.features import (
    FEATURES,
    feature_table,
    with_indicators,
    with_rule_signals,
)
from barsmith.sources.schemas import BARS
from tests.made_up import make_bar_rows, make_bars_df, day, make_df, random_walk

SIX_BARS = [
    ("A", day(index), float(close), float(high), float(low), float(close), volume)
    for index, (high, low, close, volume) in enumerate(
        [
            (11, 9, 10, 100),
            (13, 10, 12, 200),
            (12, 10, 11, 150),
            (12, 8, 11, 120),
            (16, 13, 15, 300),
            (15, 11, 12, 250),
        ]
    )
]
EXPECTED_INDICATORS = {
    "rsi": [None, None, None, 66.6667, 80, 57.1429],
    "ema3": [10, 11, 11, 11, 13, 12.5],
    "macd": [0, 0.3333, 0.1111, 0.0370, 0.6790, 0.0597],
    "macd_signal": [0, 0.2222, 0.1481, 0.0741, 0.4774, 0.1989],
    "stoch_k": [None, None, 50, 60, 87.5, 50],
    "stoch_d": [None, None, None, 55, 73.75, 68.75],
    "williams_r": [None, None, -50, -40, -12.5, -50],
    "roc": [None, None, None, 10, 25, 9.0909],
    "return_1d": [None, 0.2, -0.0833, 0, 0.3636, -0.2],
    "volatility_3d": [None, None, None, 0.1456, 0.2377, 0.2857],
    "true_range": [2, 3, 2, 4, 5, 4],
    "atr": [None, None, 2.3333, 3, 3.6667, 4.3333],
    "adx": [None, None, None, None, 44.4444, 11.1111],
    "bb_upper": [None, None, 13, 12.4880, 16.9521, 16.8300],
    "bb_percent": [None, None, 0.5, 0.3557, 0.7887, 0.4199],
    "zscore_close": [None, None, 0, -0.5774, 1.1547, -0.3203],
    "obv": [0, 200, 50, 50, 350, 100],
    "cmf": [None, None, 0.1481, 0.2695, 0.2807, 0.0522],
}


def collect_columns(df):
    return df.orderBy("ticker", "date").toArrow().to_pydict()


def reference_ema(values, span):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + (value - averages[-1]) * 2 / (span + 1))
    return averages


def test_indicators_match_hand_calculated_values(spark):
    three_bar_indicators = [
        indicator(3)
        for indicator in (
            indicators.rsi,
            indicators.ema,
            indicators.williams_r,
            indicators.roc,
            indicators.volatility,
            indicators.atr,
            indicators.adx,
            indicators.bollinger,
            indicators.zscore,
            indicators.cmf,
        )
    ]
    other_indicators = [
        indicators.macd(2, 3, 2),
        indicators.stochastic(3, 2),
        indicators.returns(),
        indicators.true_range(),
        indicators.obv(),
    ]
    actual = collect_columns(
        with_indicators(
            make_df(spark, BARS, SIX_BARS), *three_bar_indicators, *other_indicators
        )
    )
    for name, expected in EXPECTED_INDICATORS.items():
        assert actual[name] == pytest.approx(expected, abs=6e-5), name
    assert not [name for name in actual if name.startswith("_")]


def test_ema_matches_reference_across_many_blocks(spark):
    closes = random_walk(20_000, seed=1)
    spans = (1, 2, 9, 50, 71, 72, 500)
    actual = collect_columns(
        with_indicators(make_bars_df(spark, A=closes), *map(indicators.ema, spans))
    )
    for span in spans:
        assert actual[f"ema{span}"] == pytest.approx(
            reference_ema(closes, span), rel=1e-12
        ), span


@pytest.mark.parametrize(
    "spans", [(12, 26, 9), (9, 26, 9), (5, 35, 35), (1, 4, 2), (3, 10, 1)]
)
def test_macd_matches_reference(spark, spans):
    closes = random_walk(5_000, seed=2)
    macd_line = [
        fast - slow
        for fast, slow in zip(
            reference_ema(closes, spans[0]), reference_ema(closes, spans[1])
        )
    ]
    actual = collect_columns(
        with_indicators(make_bars_df(spark, A=closes), indicators.macd(*spans))
    )
    assert actual["macd"] == pytest.approx(macd_line, abs=1e-12 * max(closes))
    assert actual["macd_signal"] == pytest.approx(
        reference_ema(macd_line, spans[2]), abs=1e-12 * max(closes)
    )


def test_flat_series_produces_exact_zeros_and_no_signals(spark):
    zero_features = set(FEATURES) - {"ema10", "ema20", "ema50", "bb_upper", "bb_lower"}
    features_df = feature_table(
        make_bars_df(spark, spread=0, CHEAP=[0.0071] * 60, DEAR=[31176092.06] * 60)
    )
    for row in features_df.filter(F.col("date") >= day(26)).collect():
        assert {row[name] for name in zero_features} == {0}
        assert {row[name] for name in set(FEATURES) - zero_features} == {row.close}
        assert not row.buy_signal and not row.sell_signal


def test_rolling_indicators_have_no_residual_error_during_trading_halt(spark):
    closes = random_walk(40, seed=3, start=3e7) + [31176092.07] * 30
    last = (
        feature_table(make_bars_df(spark, spread=0, A=closes))
        .orderBy("date")
        .collect()[-1]
    )
    assert (
        last.rsi,
        last.adx,
        last.atr,
        last.bb_percent,
        last.zscore_close,
        last.volatility_10d,
    ) == (0,) * 6
    assert last.bb_upper == last.bb_lower == last.close


def test_zero_close_produces_nulls_for_ten_bars(spark):
    closes = random_walk(60, seed=4)
    closes[40] = 0
    actual = collect_columns(feature_table(make_bars_df(spark, A=closes)))
    null_indices = {
        name: [index for index in range(26, 60) if actual[name][index] is None]
        for name in FEATURES
    }
    assert actual["return_1d"][40] == -1
    assert {name: indices for name, indices in null_indices.items() if indices} == {
        "return_1d": [41],
        "return_5d": [45],
        "roc": [50],
        "volatility_10d": list(range(41, 51)),
    }


def test_has_all_features_filter_matches_dropna(spark):
    zero_divisors = [
        ("RANGE", day(index), 1.0, 0.0, 1e-10, 1.0, 5) for index in range(50)
    ]
    zero_closes = make_bar_rows(
        "CLOSE", [0 if index in (3, 30, 55) else 5 + index % 7 for index in range(80)]
    )
    features_df = feature_table(make_df(spark, BARS, zero_divisors + zero_closes))
    assert (
        sorted(features_df.filter(HAS_ALL_FEATURES).collect())
        == sorted(features_df.dropna().collect())
        != []
    )


def test_gain_loss_ratio_of_two_thirds_gives_rsi_just_below_40(spark):
    closes = [*range(100, 400, 5), *[400] * 13, 402, 399]
    last = (
        with_rule_signals(make_bars_df(spark, A=closes)).orderBy("date").collect()[-1]
    )
    assert last.rsi == pytest.approx(40) and last.buy_signal
    assert (
        not with_rule_signals(make_bars_df(spark, A=closes), Thresholds(30, 70))
        .orderBy("date")
        .collect()[-1]
        .buy_signal
    )


def test_supports_custom_key_order_and_value_columns(spark):
    rows = [("x", "bid", 2, 3.0), ("x", "bid", 1, 1.0), ("x", "ask", 1, 8.0)]
    quotes_df = make_df(
        spark,
        {"pair": "string", "kind": "string", "tick": "int", "mid": "double"},
        rows,
    )
    smoothed_df = with_indicators(
        quotes_df,
        indicators.ema(3, "mid", "smooth"),
        keys=("pair", "kind"),
        order="tick",
    )
    assert sorted(row.smooth for row in smoothed_df.collect()) == [1, 2, 8]


def test_rejects_invalid_parameters_and_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="at least one bar"):
        indicators.rsi(0)
    with pytest.raises(ValueError, match="at least 1"):
        indicators.ema(0)
    with pytest.raises(ValueError, match="column rsi"):
        with_indicators(
            make_df(spark, BARS, SIX_BARS), indicators.rsi(3), indicators.rsi(4)
        )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 10**7).map(lambda cents: cents / 100), min_size=35, max_size=70
    )
)
def test_features_are_bounded_and_independent_of_future_bars_other_tickers_and_row_order(
    spark, closes
):
    rows = make_bar_rows("A", closes)
    baseline_df = feature_table(make_df(spark, BARS, rows[:-5])).select(
        "date", *FEATURES
    )
    combined_df = make_df(
        spark, BARS, reversed(rows + make_bar_rows("B", closes[::-1]))
    ).repartition(5)
    actual = (
        feature_table(combined_df)
        .filter("ticker = 'A'")
        .select("date", *FEATURES)
        .orderBy("date")
        .collect()
    )
    assert actual[:-5] == baseline_df.orderBy("date").collect()
    assert all(
        0 <= row[name] <= 100 + 1e-9
        for row in actual[26:]
        for name in ("rsi", "stoch_k", "adx")
    )
