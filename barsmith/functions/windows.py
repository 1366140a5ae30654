"""Spark SQL window expression templates over the bars of a series.

``{keys}`` and ``{order}`` are placeholders for the partition and ordering columns of a series; they are filled in
by ``barsmith.operators.features.with_indicators``. Window sizes are in bars, not days.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

_MAX_WEIGHT_DIGITS = 200


class Indicator(NamedTuple):
    """Column names mapped to SQL expressions, evaluated in four passes over a series. Helper columns start with ``_``.

    Each pass may reference columns from earlier passes, and all but the first may reference ``_position``,
    the zero-based bar index. Indicators that are computed together share the passes.
    """

    lags: Mapping[str, str] = {}
    block_sums: Mapping[str, str] = {}
    windows: Mapping[str, str] = {}
    finals: Mapping[str, str] = {}


def combine_indicators(*indicators: Indicator) -> Indicator:
    """Merge indicators into one, computing shared helper columns only once."""
    combined = Indicator({}, {}, {}, {})
    for indicator in indicators:
        for merged, columns in zip(combined, indicator):
            for name, expr in columns.items():
                if merged.setdefault(name, expr) != expr:
                    raise ValueError(
                        f"two indicators define the column {name} differently"
                    )
    return combined


def double(value: float) -> str:
    """Format a SQL double literal. Without the suffix Spark would parse ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def _over_clause(frame: str = "", within: str = "") -> str:
    return f"OVER (PARTITION BY {{keys}}{within} ORDER BY {{order}} {frame})"


POSITION = Indicator(lags={"_position": f"row_number() {_over_clause()} - 1"})


def lag(expr: str, offset: int = 1) -> str:
    """Return SQL for the value ``offset`` bars earlier, or null if there is no such bar."""
    return f"lag({expr}, {offset}) {_over_clause()}"


def lead(expr: str, default: str) -> str:
    """Return SQL for the value on the next bar, or ``default`` on the last bar."""
    return f"lead({expr}, 1, {default}) {_over_clause()}"


def running_sum(expr: str) -> str:
    """Return SQL for the cumulative sum from the first bar through the current bar."""
    return f"sum({expr}) {_over_clause('ROWS UNBOUNDED PRECEDING')}"


def rolling(agg_func: str, expr: str, n_bars: int, starts_at: int = 0) -> str:
    """Return SQL for a rolling aggregate over the last ``n_bars`` values.

    The result is null until the window is full, counting from position ``starts_at``. Spark recomputes every
    frame, so rounding error does not carry over from bars that have left the window.
    """
    if n_bars < 1:
        raise ValueError(f"a window needs at least one bar, not {n_bars}")
    return f"if(_position >= {starts_at + n_bars - 1}, {agg_func}({expr}) {_over_clause(f'ROWS {n_bars - 1} PRECEDING')}, NULL)"


def rolling_mean(expr: str, n_bars: int, starts_at: int = 0) -> str:
    """Return SQL for the simple moving average of the last ``n_bars`` values."""
    return f"({rolling('sum', expr, n_bars, starts_at)} / {n_bars})"


def decayed_sum(name: str, expr: str, decay: float) -> Indicator:
    """Build an indicator for ``s[t] = decay * s[t-1] + expr[t]``, available as ``name`` in the final pass.

    A window function cannot reference its own previous result, so the recurrence is unrolled into
    ``decay^t * sum(expr[k] / decay^k)``. To keep the weights finite, they reset in fixed-size blocks,
    and each block carries over the final sum of the previous one. Blocks are long enough for anything
    older to have decayed by 25 orders of magnitude, far below the precision of a double.
    """
    if decay == 0:
        return Indicator(windows={name: expr})
    block_size = _block_size(decay)
    weight = f"pow({double(decay)}, _position % {block_size})"
    block_sum_col = f"_block_sum_{name}"
    block_window = _over_clause(
        "ROWS UNBOUNDED PRECEDING", within=f", _position div {block_size}"
    )
    preceding_window = _over_clause("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    carry = f"last(if(_position % {block_size} = {block_size - 1}, {block_sum_col}, NULL), true) {preceding_window}"
    return Indicator(
        block_sums={block_sum_col: f"sum(({expr}) / {weight}) {block_window}"},
        windows={
            name: f"{weight} * ({block_sum_col} + coalesce({carry}, 0) * {double(decay**block_size)})"
        },
    )


def _block_size(decay: float) -> int:
    """Return the largest safe block size among 4, 32, 256 and so on. Using few sizes lets similar spans share a window."""
    max_size = _MAX_WEIGHT_DIGITS / -math.log10(decay)
    size = 4
    while size * 8 <= max_size:
        size *= 8
    return size
