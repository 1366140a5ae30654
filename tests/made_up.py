"""Test data builders. All tickers, prices and corrupted text are synthetic."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.schemas import BARS, INPUTS, Schema, to_ddl

NAN = math.nan
FIRST_DAY = datetime.date(2024, 1, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=day_offset)


def make_timestamp(day_offset: int, minutes: float = 0) -> datetime.datetime:
    return datetime.datetime.combine(
        day(day_offset), datetime.time()
    ) + datetime.timedelta(minutes=minutes)


def make_arrow_table(schema: Schema, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name, schema in INPUTS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def random_walk(length: int, seed: int, start: float = 100.0) -> list[float]:
    rng, closes = random.Random(seed), [start]
    while len(closes) < length:
        closes.append(closes[-1] * math.exp(rng.gauss(0, 0.02)))
    return closes


def make_bar_rows(
    ticker: str,
    closes: Sequence[float],
    spread: float = 0.01,
    step: int = 1,
    start: int = 0,
) -> list[tuple]:
    """Build clean bars ``step`` days apart, with high and low within a fraction ``spread`` of the close."""
    rng = random.Random(len(closes))
    return [
        (
            ticker,
            day(start + step * index),
            close,
            close * (1 + spread * rng.random()),
            close * (1 - spread * rng.random()),
            close,
            rng.randrange(10**10),
        )
        for index, close in enumerate(map(float, closes))
    ]


def make_bars_df(
    spark: SparkSession, spread: float = 0.01, **closes: Sequence[float]
) -> DataFrame:
    """Build a DataFrame of clean daily bars from closing prices keyed by ticker."""
    return make_df(
        spark,
        BARS,
        [
            row
            for ticker, values in closes.items()
            for row in make_bar_rows(ticker, values, spread)
        ],
    )


def make_delivery(
    ticker: str,
    day_offset: int,
    close: float | None,
    fetched_at: datetime.datetime | None = None,
) -> tuple:
    """Build a delivery row with all OHLC prices set to ``close``. ``fetched_at`` defaults to the next morning."""
    return (
        ticker,
        day(day_offset),
        close,
        close,
        close,
        close,
        100,
        fetched_at or make_timestamp(day_offset + 1, 210),
    )


def to_deliveries(bars: Iterable[tuple]) -> list[tuple]:
    """Convert clean bars to delivery rows with ``fetched_at`` set to the next morning."""
    return [(*bar, make_timestamp((bar[1] - FIRST_DAY).days + 1, 210)) for bar in bars]


def make_log_row(
    row_id: int,
    ticker: str | None,
    date: str | None,
    signal: str | None,
    close: str | None,
) -> tuple:
    return row_id, 1, date, ticker, signal, close, 0.75, None


def make_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build rows for every input table, with valid keys but as many other data quality issues as possible."""
    rng = random.Random(seed)
    bars = _make_dirty_bars(rng)
    tickers = [*sorted({bar[0] for bar in bars}), "NO BARS"]
    tables = {
        "bars": bars,
        "bar_updates": _make_dirty_updates(rng, bars),
        "bar_lines": _assign_to_export_files(_make_dirty_lines(rng), bars),
        "watchlist": [
            (ticker,) for ticker in (*tickers[1:], *tickers[3:6], None, "walk ")
        ],
        "close_state": [
            ("FLAT", 31176092.06),
            ("WALK", NAN),
            ("RISING", None),
            ("SHORT", 1.0),
            ("NO BARS", NAN),
        ],
        "trade_log": _make_dirty_log(rng, tickers),
        "forecasts": _with_duplicates(rng, _make_dirty_forecasts(rng, tickers)),
        "model_scores": _with_duplicates(rng, _make_dirty_scores(rng, tickers)),
        "param_grid": [
            (1, "full", 3, 2, 0.3, 1.0, 1.0, 1.0),
            (2, "full", 6, 2, 0.3, 1.0, 1.0, 1.0),
            (5, "quick", 4, 1, 0.3, 0.7, 0.7, 3.0),
        ],
        "tuning_requests": [
            (1, "WALK", "Buy", None, None, None),
            (2, "WALK", "Buy", "full", "f1", 5),
            (3, "WALK", "Sell", "quick", "accuracy", 2),
            (4, "WALK", "buy", "quick", "f1", 5),
            (5, None, None, None, None, None),
            (6, "WALK", "Buy", "Quick", "f1", 5),
            (7, "WALK", "Buy", "quick", "auc", 5),
            (8, "WALK", "Buy", "quick", "f1", -1),
            (9, "WALK", "Buy", "quick", "f1", 2**31 - 1),
            (10, "FLAT", "Buy", "quick", "f1", 2),
        ],
        "fold_results": _with_duplicates(rng, _make_dirty_folds(rng, tickers)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _revise_delivery(
    rng: random.Random, row: tuple, fetched_at: datetime.datetime
) -> tuple:
    """Return a revision of a delivery with a new close and, at random, one null or NaN field."""
    values = [*row[:-1], fetched_at]
    values[5] = values[3]
    if rng.random() < 0.3:
        field_index = rng.randrange(2, 7)
        values[field_index] = None if field_index == 6 else rng.choice([None, NAN])
    return tuple(values)


def _make_dirty_bars(rng: random.Random) -> list[tuple]:
    closes_with_zeros = random_walk(150, seed=3)
    closes_with_zeros[60] = closes_with_zeros[61] = closes_with_zeros[149] = 0.0
    unrevised_rows = to_deliveries(
        make_bar_rows("FLAT", [31176092.06] * 60, spread=0)
        + make_bar_rows("RISING", range(1, 81))
        + make_bar_rows("SHORT", [1.0])
        + make_bar_rows("FIFTY-FIVE", random_walk(55, seed=4))
        + make_bar_rows("FIFTY-SIX", random_walk(56, seed=5))
        + make_bar_rows(
            "HALTED",
            random_walk(60, seed=6) + [77.7] * 70,
            spread=0,
            step=30,
            start=-3600,
        )
        + make_bar_rows("", random_walk(40, seed=8), step=120, start=-4400)
        + make_bar_rows("ZEROS", closes_with_zeros)
    )
    revisable_rows = to_deliveries(
        make_bar_rows("WALK", random_walk(370, seed=1))
        + make_bar_rows(
            "walk", random_walk(330, seed=2, start=0.004), step=7, start=-1940
        )
        + make_bar_rows(" Ü/=%", random_walk(120, seed=9), start=246)
    )
    revisions = [
        _revise_delivery(rng, row, row[-1] + datetime.timedelta(seconds=seconds))
        for row in rng.sample(revisable_rows, 120)
        for seconds in rng.sample(
            [-40000, -39990, -39980, -20000, 5, 86400, 86400 * 30], 3
        )
    ]
    high_below_low_row = ("SHORT", day(1), 1.0, 0.5, 2.0, 1.0, 0, make_timestamp(2))
    return _with_duplicates(
        rng,
        [
            *unrevised_rows,
            *revisable_rows,
            *revisions,
            high_below_low_row,
            make_delivery("NEVER COMPLETE", 0, None),
        ],
    )


def _make_dirty_updates(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    bars_by_key = {row[:2]: row for row in bars if row[0] in ("WALK", "walk")}
    revisions = [
        _revise_delivery(
            rng, row, row[-1] + datetime.timedelta(days=rng.choice([-99, 0, 99]))
        )
        for row in rng.sample(list(bars_by_key.values()), 40)
    ]
    new_rows = to_deliveries(
        make_bar_rows("WALK", random_walk(8, seed=10), start=370)
        + make_bar_rows("NO BARS", [5, 6], start=370)
    )
    incomplete_rows = [
        make_delivery("SHORT", day_offset, NAN, make_timestamp(300))
        for day_offset in (0, 1)
    ]
    replayed_rows = [row for row in bars if row[0] == "RISING"][:3]
    return _with_duplicates(rng, revisions + new_rows + incomplete_rows + replayed_rows)


def _make_dirty_lines(rng: random.Random) -> list[str | None]:
    valid_fields = ["AB.C", "2024-02-29", "1.5", "-2", "0.25", "007.10", "42"]
    replacements = [
        "",
        " ",
        "\r",
        "null",
        "NaN",
        "nan",
        "NULL",
        "Ticker",
        "ticker",
        "a,b",
        "é",
    ]
    replacements += [
        "1.",
        ".5",
        "+1",
        "-",
        "1e3",
        "１",
        "1 2",
        "\t1",
        "1\n",
        '"1"',
        "9" * 18,
        "9" * 19,
    ]
    replacements += ["2023-02-29", "2024-2-9", "0000-01-01", "1500-01-01"]
    lines = [
        None,
        "",
        " \r ",
        "\n",
        ",,,,,,",
        "Ticker",
        " Ticker\r",
        "Ticker\n",
        "<html>" * 2000,
        ",".join(valid_fields[:6]),
    ]
    for index in range(len(valid_fields)):
        for replacement in (*replacements, valid_fields[index]):
            fields = [*valid_fields[:index], replacement, *valid_fields[index + 1 :]]
            lines.append(
                ",".join(
                    rng.choice(["{}", "{}", " {} ", "\r{} \r"]).format(field)
                    for field in fields
                )
            )
    return lines


def _assign_to_export_files(lines: list[str | None], bars: list[tuple]) -> list[tuple]:
    """Assign the lines and conflicting versions of some bars to file names with an early, late or no valid export date."""
    file_names = ["exports/2024-03-01/a.csv", "exports/2025-01-03/b"]
    file_names += ["export.csv", "exports/2023-02-29/c", "x/exports/2024-03-01/"]
    rows = [
        (file_names[index % len(file_names)], line) for index, line in enumerate(lines)
    ]
    for index, (ticker, date, *_) in enumerate(bars[::23]):
        file_name = f"exports/{date + datetime.timedelta(index % 3 - 1)}/rivals.csv"
        rows += [
            (file_name, f"{ticker},{date},1,2,1,{close},7") for close in (1.25, 1.5)
        ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _make_dirty_log(rng: random.Random, tickers: list[str]) -> list[tuple]:
    dates = [str(day(day_offset)) for day_offset in range(-20, 400, 21)]
    dates += [None, "", "2024-02-30", "3/4/2024", "２０２４", "𝟚"]
    signals = ["BUY", "SELL"] * 6 + ["HOLD", "buy", "SELL ", None]
    price_formats = ["{:.2f}"] * 6 + [
        "${:.1f} USD",
        "-{:.2f}",
        "1,{:.2f}",
        "{:.0f}",
        "{:.1E}",
    ]
    price_formats += ["x\n{:.1f} 9.9", "n/a", "２.５"]
    return [
        (
            row_id,
            rng.choice([None, 1, 2]),
            rng.choice(dates),
            rng.choice([*tickers, *["WALK"] * 8, None]),
            rng.choice(signals),
            (
                rng.choice(price_formats).format(rng.randrange(400, 410) / 4)
                if rng.random() < 0.95
                else None
            ),
            rng.choice([None, NAN, rng.random()]),
            rng.choice([None, "", 'a "note"\r\n, ü']),
        )
        for row_id in rng.sample(range(-70_000, 70_000), 900)
    ]


def _make_dirty_forecasts(rng: random.Random, tickers: list[str]) -> list[tuple]:
    closes = [100.0, 12345678.5, 0.00001234, 1e7, 0.1 + 0.2, -3.25, 0.0]
    accuracies = [None, NAN, 0.5, 0.25, 0.625, 0.875, 0.995, 1.0]
    outlier_row = (1, "HUGE", "Buy", day(0), 1e22, 1, 0.75)
    return [outlier_row] + [
        (
            run_id,
            ticker,
            side,
            day(22 + 21 * (run_id % 3)),
            rng.choice(closes),
            *prediction_and_accuracy,
        )
        for run_id in range(1, 9)
        for ticker in tickers
        for side in rng.sample(["Buy", "Sell", "buy"], rng.choice([1, 3, 3]))
        for prediction_and_accuracy in [
            (rng.choice([None, -1, 0, 1, 1, 2]), rng.choice(accuracies))
        ]
    ]


def _make_dirty_scores(rng: random.Random, tickers: list[str]) -> list[tuple]:
    return [
        (
            ticker,
            side,
            day(day_offset),
            rng.choice(["train", "train", "test", "Test"]),
            *label_and_score,
        )
        for ticker in tickers[2:]
        for side in rng.sample(["Buy", "Sell", "sell"], 2)
        for day_offset in range(rng.choice([1, 5, 70]))
        for label_and_score in [
            (
                rng.choice([0, 0, 0, 1, 1, 2, None]),
                rng.choice([None, NAN, 0.5, 0.1, 0.2, 0.8, 0.9]),
            )
        ]
    ]


def _make_dirty_folds(rng: random.Random, tickers: list[str]) -> list[tuple]:
    return [
        (
            ticker,
            side,
            param_id,
            fold,
            *(None if rng.random() < 0.01 else rng.randrange(2) for _ in range(4)),
        )
        for ticker in tickers
        for side in ("Buy", "Sell")
        for param_id in rng.sample([1, 2, 5, 99], 3)
        for fold in rng.choice([range(5), range(5), range(-1, 7), range(3), [9]])
    ]
