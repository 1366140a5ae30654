"""Tests for bar cleaning, lookback windows and ticker change detection."""

from __future__ import annotations

import datetime
import math
import random

from barsmith.operators import bars, gaps
from barsmith.sources.schemas import CLOSE_STATE, DELIVERIES, WATCHLIST
from tests.compare import assert_rows
from tests.made_up import NAN, day, make_delivery, make_df, make_timestamp


def test_clean_bars_selects_latest_version_before_dropping_incomplete_rows(spark):
    rows = [
        make_delivery("A", 0, 2.0, make_timestamp(9)),
        make_delivery("A", 0, 1.0, make_timestamp(1)),
        make_delivery("A", 1, 3.0, make_timestamp(2)),
        make_delivery("A", 1, NAN, make_timestamp(3)),
        make_delivery("A", 2, None, make_timestamp(3)),
        make_delivery("A", 2, 0.0, make_timestamp(4)),
        make_delivery("A", 2, 0.0, make_timestamp(4)),
    ]
    clean_df = bars.clean_bars(make_df(spark, DELIVERIES, rows))
    assert_rows(clean_df.select("date", "close"), [(day(0), 2.0), (day(2), 0.0)])


def test_lookback_excludes_start_date_and_includes_as_of_date(spark):
    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [
            make_delivery(ticker, n, 1.0)
            for ticker in "Aa"
            for n in (-1461, -1460, 0, 1)
        ],
    )
    watchlist_df = make_df(spark, WATCHLIST, [("A",), ("A",), (None,), ("a ",)])
    scanned_df = bars.scan_bars(deliveries_df, watchlist_df, day(0))
    assert_rows(
        scanned_df.select("ticker", "date"),
        [("A", datetime.date(2020, 1, 2)), ("A", day(0))],
    )


def test_ticker_is_unchanged_only_if_stored_close_matches_exactly(spark):
    stored_closes = {
        "SAME": 5.0,
        "LAST BIT": math.nextafter(5.0, 6),
        "NULL": None,
        "NAN": NAN,
        "GONE": 1.0,
    }
    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [
            make_delivery(ticker, 0, 5.0)
            for ticker in {*stored_closes, "NEW"} - {"GONE"}
        ],
    )
    latest_df = bars.summarize_latest_bars(bars.clean_bars(deliveries_df))
    changed_df = bars.filter_changed_tickers(
        latest_df, make_df(spark, CLOSE_STATE, stored_closes.items())
    )
    expected = [
        ("LAST BIT", stored_closes["LAST BIT"]),
        ("NULL", None),
        ("NAN", None),
        ("NEW", None),
    ]
    assert_rows(changed_df.select("ticker", "stored_close"), expected)


def test_due_lookbacks_match_sequential_daily_runs(spark):
    rng = random.Random(1)
    closes_by_ticker = {
        f"T{index}": {
            n: float(rng.randrange(2))
            for n in rng.sample([*range(-34, -27), *range(-2, 9)], size)
        }
        for index, size in enumerate([1, 2, 3, 6, 14] * 12)
    }
    state = {
        ticker: rng.choice([0.0, 1.0, None, NAN])
        for ticker in list(closes_by_ticker)[5:]
    }
    deliveries = [
        make_delivery(ticker, n, close)
        for ticker, closes in closes_by_ticker.items()
        for n, close in closes.items()
    ]
    lookbacks_df = bars.due_lookbacks(
        make_df(spark, DELIVERIES, deliveries),
        make_df(spark, WATCHLIST, [(ticker,) for ticker in closes_by_ticker]),
        make_df(spark, CLOSE_STATE, state.items()),
        day(0),
        day(6),
        months=1,
    )
    expected = []
    for as_of_day in range(7):
        for ticker, closes in closes_by_ticker.items():
            window_days = [n for n in closes if as_of_day - 31 < n <= as_of_day]
            if window_days and closes[max(window_days)] != state.get(ticker):
                state[ticker] = closes[max(window_days)]
                expected += [(day(as_of_day), ticker, day(n)) for n in window_days]
    assert_rows(lookbacks_df.select("as_of", "ticker", "date"), expected)


def test_gaps_count_missing_and_incomplete_bars_even_when_most_or_all_downloads_failed(
    spark,
):
    days_by_ticker = {
        "A": [0, 1, 2, 3, 4, 7, 9],
        "B": [0, 1, 2, 4, 7],
        "C": [1, 2, 4],
        "LATE": [7],
        "HOLES": [0, 2, 7],
    }
    rows = [
        make_delivery(ticker, n, 1.0)
        for ticker, days in days_by_ticker.items()
        for n in days
    ] + [make_delivery("HOLES", 1, NAN)]
    expected = [
        ("HOLES", 0, 2, 1, 0.75),
        ("HOLES", 2, 7, 2, 0.75),
        ("B", 2, 4, 1, 0.25),
        ("C", 2, 4, 1, 0.25),
    ]
    expected.append(("A", 7, 9, 1, 0.0))
    gaps_df = gaps.find_bar_gaps(bars.clean_bars(make_df(spark, DELIVERIES, rows)))
    assert_rows(
        gaps_df,
        [
            (ticker, day(prev_day), day(next_day), *rest)
            for ticker, prev_day, next_day, *rest in expected
        ],
    )
