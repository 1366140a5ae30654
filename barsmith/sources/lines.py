"""Classify and parse raw lines from CSV exports of bars.

Exports contain headers, error pages and stray quotes. Spark's CSV parser could misinterpret these, so lines
are split on every comma and validated against a strict regex instead. Malformed input never raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import DAY_PATTERN
from barsmith.sources.schemas import BARS, PRICES

OK = "ok"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"
SKIPPED = "skipped"
UNDATED = "undated"

# Each export is stored in a folder named after its date and is downloaded early the next day.
EXPORT_FOLDER = rf"\Aexports/({DAY_PATTERN})/"
DOWNLOAD_DELAY = "INTERVAL '1 03:30' DAY TO MINUTE"

HEADER_START = "Ticker"
PADDING = " \r"

_PAD = f"[{PADDING}]*+"
_TICKER = f"(?!{HEADER_START}{_PAD},)[^,]++"
_PRICE = r"-?[0-9]++(?:\.[0-9]++)?"
_VOLUME = "[0-9]{1,18}"
_OR_MISSING_PATTERN = "|null|NaN|"


def _is_well_formed(missing_pattern: str = "") -> Column:
    """Return whether a line has seven well-formed fields, including a valid calendar date."""
    fields = [
        _TICKER,
        DAY_PATTERN,
        *[_PRICE + missing_pattern] * len(PRICES),
        _VOLUME + missing_pattern,
    ]
    pattern = ",".join(f"{_PAD}(?:{field}){_PAD}" for field in fields)
    date = F.substring_index(F.substring_index("line", ",", 2), ",", -1).try_cast(
        "date"
    )
    return F.col("line").rlike(rf"\A{pattern}\z") & date.isNotNull()


def is_skipped() -> Column:
    """Return whether a line is null, blank or a header."""
    return F.col("line").isNull() | F.col("line").rlike(
        rf"\A{_PAD}(?:\z|{HEADER_START}{_PAD}(?:,|\z))"
    )


def download_time() -> Column:
    """Derive the download timestamp from the date in ``file_name``, or null if it has no valid date."""
    export_date = F.regexp_extract("file_name", EXPORT_FOLDER, 1).try_cast("date")
    return export_date.cast("timestamp_ntz") + F.expr(DOWNLOAD_DELAY)


def parse_bars(lines_df: DataFrame) -> DataFrame:
    """Filter to lines containing a complete bar and add the typed bar columns. Casts ignore padding."""
    fields = F.col("fields")
    casts = {
        name: fields[index].try_cast(dtype)
        for index, (name, dtype) in enumerate(BARS.items())
    }
    split_df = lines_df.filter(_is_well_formed()).withColumn(
        "fields", F.split("line", ",")
    )
    return split_df.withColumns(
        {**casts, "ticker": F.btrim(fields[0], F.lit(PADDING))}
    ).drop("fields")


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid, non-skipped lines. ``status`` is incomplete if only numbers are missing, otherwise malformed."""
    status = F.when(_is_well_formed(_OR_MISSING_PATTERN), INCOMPLETE).otherwise(
        MALFORMED
    )
    return lines_df.filter(~_is_well_formed() & ~is_skipped()).withColumn(
        "status", status
    )
