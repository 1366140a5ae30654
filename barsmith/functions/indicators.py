"""Technical indicators as SQL window expressions, to be applied with ``with_indicators``.

Any number of indicators share one shuffle and four window passes. Inputs must be complete bars. Rolling
means are simple moving averages, not Wilder's smoothing.
"""

from __future__ import annotations

from barsmith.functions.windows import (
    Indicator,
    combine_indicators,
    decayed_sum,
    double,
    lag,
    rolling,
    rolling_mean,
    running_sum,
)

# Added to denominators to avoid division by zero on a flat series.
EPSILON = double(1e-10)

RSI_PERIOD = 14


def lag_columns(*columns: str) -> Indicator:
    """Define ``_previous_<column>`` helper columns holding the previous bar's values."""
    return Indicator(lags={f"_previous_{column}": lag(column) for column in columns})


def rsi(
    period: int = RSI_PERIOD, column: str = "close", name: str = "rsi"
) -> Indicator:
    """Relative strength index, from 0 to 100. It is 0 for a window with no gains, including a flat one."""
    avg_gain = rolling_mean(
        f"greatest({column} - _previous_{column}, 0)", period, starts_at=1
    )
    avg_loss = rolling_mean(
        f"greatest(_previous_{column} - {column}, 0)", period, starts_at=1
    )
    return combine_indicators(
        lag_columns(column),
        Indicator(
            windows={name: f"100 - 100 / (1 + {avg_gain} / ({avg_loss} + {EPSILON}))"}
        ),
    )


def ema_decay(span: float) -> float:
    """Return the per-bar EMA decay factor (1 - alpha) for ``span``."""
    if span < 1:
        raise ValueError(f"a span must be at least 1, not {span}")
    return 1 - 2 / (span + 1)


def _ema_gap_increment(column: str, span: int) -> str:
    """Return SQL for the current bar's contribution to the gap between the EMA and ``column``."""
    return f"{double(ema_decay(span))} * (_previous_{column} - {column})"


def ema_gap(span: int, name: str, column: str = "close", start: str = "0") -> Indicator:
    """The EMA minus the current value, initialised to ``start``.

    The gap depends only on changes in the value. It is exactly 0 until the value changes, so rounding
    errors cannot cause a false EMA crossover on a flat series.
    """
    return combine_indicators(
        lag_columns(column),
        decayed_sum(
            name,
            f"coalesce({_ema_gap_increment(column, span)}, {start})",
            ema_decay(span),
        ),
    )


def ema(
    span: int,
    column: str = "close",
    name: str | None = None,
    resume_from: str | None = None,
) -> Indicator:
    """Exponential moving average, named ``ema<span>`` by default.

    Seeded from the first row's ``resume_from`` column if that is not null, otherwise from the first value.
    """
    name = name or f"ema{span}"
    gap = ema_gap(
        span,
        name,
        column,
        start=f"coalesce({resume_from} - {column}, 0)" if resume_from else "0",
    )
    return gap._replace(windows={name: f"{column} + {gap.windows[name]}"})


def macd(
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    column: str = "close",
    name: str = "macd",
) -> Indicator:
    """MACD line ``macd`` (fast EMA minus slow EMA), signal line ``macd_signal`` and histogram ``macd_hist``.

    An EMA of an EMA is a weighted difference of the two individual EMAs,
    so the signal line needs no additional window passes.
    """
    gap_cols = {span: f"_gap_{column}_{span}" for span in (fast, slow, signal)}
    components = [ema_gap(span, gap_col, column) for span, gap_col in gap_cols.items()]
    signal_decay = ema_decay(signal)

    def build_smoothed_gap(span: int) -> str:
        decay = ema_decay(span)
        if span != signal:
            return f"{double(decay / (decay - signal_decay))} * ({gap_cols[span]} - {gap_cols[signal]})"
        # For equal spans, use the limit of the weighted difference, which also weights each change by its age.
        components.append(
            decayed_sum(
                f"_aged{gap_cols[span]}",
                f"_position * coalesce({_ema_gap_increment(column, span)}, 0)",
                decay,
            )
        )
        return f"((_position + 1) * {gap_cols[span]} - _aged{gap_cols[span]})"

    macd_line = f"({gap_cols[fast]} - {gap_cols[slow]})"
    signal_line = f"{double(1 - signal_decay)} * ({build_smoothed_gap(fast)} - {build_smoothed_gap(slow)})"
    finals = {
        name: macd_line,
        f"{name}_signal": signal_line,
        f"{name}_hist": f"{macd_line} - {signal_line}",
    }
    return combine_indicators(*components, Indicator(finals=finals))


def _price_range(period: int) -> tuple[dict[str, str], str]:
    """Return window expressions for the rolling high and low, and SQL for the range between them."""
    windows = {
        f"_high_{period}": rolling("max", "high", period),
        f"_low_{period}": rolling("min", "low", period),
    }
    return windows, f"_high_{period} - _low_{period} + {EPSILON}"


def stochastic(k_period: int = 14, d_period: int = 3, name: str = "stoch") -> Indicator:
    """Stochastic oscillator: the close's percent position in the rolling range ``stoch_k``, and its SMA ``stoch_d``."""
    windows, price_range = _price_range(k_period)
    k = f"try_divide(100 * (close - _low_{k_period}), {price_range})"
    return Indicator(
        windows=windows,
        finals={f"{name}_k": k, f"{name}_d": rolling_mean(k, d_period, k_period - 1)},
    )


def williams_r(period: int = 14, name: str = "williams_r") -> Indicator:
    """Williams %R: the close relative to the rolling high, from -100 to 0. It is 0 for a flat range."""
    windows, price_range = _price_range(period)
    return Indicator(
        windows=windows,
        finals={name: f"try_divide(100 * (close - _high_{period}), {price_range})"},
    )


def _pct_change(column: str, period: int) -> str:
    return f"(try_divide({column}, {lag(column, period)}) - 1)"


def returns(
    period: int = 1, column: str = "close", name: str | None = None
) -> Indicator:
    """Fractional return over ``period`` bars; null if the base value is 0. Named ``return_<period>d`` by default."""
    return Indicator(lags={name or f"return_{period}d": _pct_change(column, period)})


def roc(period: int = 10, column: str = "close", name: str = "roc") -> Indicator:
    """Rate of change: the percentage change over ``period`` bars; null if the base value is 0."""
    return Indicator(lags={name: f"{_pct_change(column, period)} * 100"})


def volatility(
    period: int = 10, column: str = "close", name: str | None = None
) -> Indicator:
    """Rolling sample standard deviation of one-bar returns, named ``volatility_<period>d`` by default.

    Null if any return in the window is missing.
    """
    bar_return = f"try_divide({column}, _previous_{column}) - 1"
    stddev = f"if({rolling('count', bar_return, period)} = {period}, {rolling('stddev_samp', bar_return, period)}, NULL)"
    return combine_indicators(
        lag_columns(column),
        Indicator(windows={name or f"volatility_{period}d": stddev}),
    )


_TRUE_RANGE = (
    "greatest(high - low, abs(high - _previous_close), abs(low - _previous_close))"
)


def true_range(name: str = "true_range") -> Indicator:
    """True range: the bar's range including any gap from the previous close; high minus low for the first bar."""
    return combine_indicators(
        lag_columns("close"), Indicator(finals={name: _TRUE_RANGE})
    )


def _average_true_range(period: int) -> Indicator:
    return combine_indicators(
        lag_columns("close"),
        Indicator(windows={f"_range_{period}": rolling_mean(_TRUE_RANGE, period)}),
    )


def atr(period: int = 14, name: str = "atr") -> Indicator:
    """Average true range."""
    return combine_indicators(
        _average_true_range(period), Indicator(finals={name: f"_range_{period}"})
    )


def adx(period: int = 14, name: str = "adx") -> Indicator:
    """Average directional index: trend strength, regardless of direction."""
    up_move = "(high - _previous_high)"
    down_move = "(_previous_low - low)"
    dm_windows = {
        f"_up_{period}": rolling(
            "sum", f"if({up_move} > greatest({down_move}, 0), {up_move}, 0)", period
        ),
        f"_down_{period}": rolling(
            "sum", f"if({down_move} > greatest({up_move}, 0), {down_move}, 0)", period
        ),
    }
    plus_di, minus_di = (
        f"100 * try_divide({dm_col}, _range_{period} + {EPSILON})"
        for dm_col in dm_windows
    )
    dx = f"100 * try_divide(abs({plus_di} - {minus_di}), {plus_di} + {minus_di} + {EPSILON})"
    trend_strength = Indicator(
        windows=dm_windows,
        finals={name: rolling_mean(dx, period, starts_at=period - 1)},
    )
    return combine_indicators(
        lag_columns("high", "low"), _average_true_range(period), trend_strength
    )


def _rolling_mean_std(column: str, period: int) -> tuple[dict[str, str], str, str]:
    """Return window expressions for the rolling mean and sample standard deviation, and SQL to read each.

    Summing equal values can introduce rounding error, which dividing by ``EPSILON`` would amplify, so a
    flat window uses the value itself as its mean.
    """
    mean_col = f"_mean_{column}_{period}"
    stddev_col = f"_deviation_{column}_{period}"
    windows = {
        mean_col: rolling_mean(column, period),
        stddev_col: rolling("stddev_samp", column, period),
    }
    return windows, f"if({stddev_col} = 0, {column}, {mean_col})", stddev_col


def bollinger(
    period: int = 20, deviations: float = 2, column: str = "close", name: str = "bb"
) -> Indicator:
    """Bollinger Bands ``bb_upper`` and ``bb_lower``, and the unclamped %B as ``bb_percent``."""
    windows, mean, stddev = _rolling_mean_std(column, period)
    upper, lower = (f"({mean} {sign} {double(deviations)} * {stddev})" for sign in "+-")
    percent_b = f"({column} - {lower}) / ({upper} - {lower} + {EPSILON})"
    return Indicator(
        windows=windows,
        finals={
            f"{name}_upper": upper,
            f"{name}_lower": lower,
            f"{name}_percent": percent_b,
        },
    )


def zscore(
    period: int = 20, column: str = "close", name: str | None = None
) -> Indicator:
    """Rolling z-score using the sample standard deviation, named ``zscore_<column>`` by default."""
    windows, mean, stddev = _rolling_mean_std(column, period)
    zscore_expr = f"({column} - {mean}) / ({stddev} + {EPSILON})"
    return Indicator(windows=windows, finals={name or f"zscore_{column}": zscore_expr})


def obv(name: str = "obv") -> Indicator:
    """On-balance volume: the running sum of volume, signed by the direction of the close."""
    obv_expr = running_sum("coalesce(sign(close - _previous_close), 0) * volume")
    return combine_indicators(lag_columns("close"), Indicator(windows={name: obv_expr}))


def cmf(period: int = 20, name: str = "cmf") -> Indicator:
    """Chaikin money flow: the rolling volume-weighted position of the close within each bar's range."""
    multiplier = f"coalesce(try_divide((close - low) - (high - close), high - low + {EPSILON}), 0)"
    money_flow = rolling("sum", f"{multiplier} * volume", period)
    volume = rolling("sum", "double(volume)", period)
    return Indicator(windows={name: f"{money_flow} / ({volume} + {EPSILON})"})
