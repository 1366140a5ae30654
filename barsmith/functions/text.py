"""Parse and format prices and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is the first match of digits, a decimal point and digits. The lookbehind only avoids redundant match attempts.
PRICE_PATTERN = r"(?<![0-9])[0-9]+\.[0-9]+"
DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Placeholders: ticker, close, side, prediction and accuracy.
ALERT_FORMAT = "%s\nClose: %s\nTomorrow %s: %s (Test Accuracy: %s)"


def parse_price(text: Column | str) -> Column:
    """Extract the price from free-form text, or null if there is none. Signs, separators and exponents are not parsed."""
    return F.regexp_extract(text, PRICE_PATTERN, 0).try_cast("double")


def parse_day(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as zero-padded YYYY-MM-DD, regardless of the session time zone."""
    return date.cast("date").cast("string")


def format_price(price: Column | str) -> Column:
    """Format a price as the shortest plain decimal that round-trips to the same double, such as 100.0 or 12345678.5.

    A cast uses scientific notation and, before Java 19, does not always give the fewest digits. Instead, use the
    first of 15, 16 and 17 significant digits that round-trips, then shift the decimal point.
    """
    value = F.col(price) if isinstance(price, str) else price
    *candidates, full_precision = (
        F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)
    )
    scientific = F.coalesce(
        *(F.when(text.try_cast("double") == value, text) for text in candidates),
        full_precision,
    )
    # Wrap the expression in a one-element array so Spark evaluates it once rather than at every reference.
    return F.when(
        value.isNotNull(),
        F.transform(F.array(scientific), _expand_scientific_notation)[0],
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\A-|\.|0*e.*", "")
    decimal_position = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    n_integer_digits = F.greatest(decimal_position, F.lit(1))
    left_padded = F.concat(
        F.repeat(F.lit("0"), n_integer_digits - decimal_position), digits
    )
    padded = F.rpad(
        left_padded, F.greatest(F.length(left_padded), n_integer_digits + 1), F.lit("0")
    )
    sign = F.when(scientific.startswith("-"), "-").otherwise("")
    return F.coalesce(
        F.concat(sign, F.overlay(padded, F.lit("."), n_integer_digits + 1, 0)),
        scientific,
    )


def alert_message() -> Column:
    """Build the three-line alert text from ``ticker``, ``close``, ``side``, ``prediction`` and ``accuracy``.

    Unlike ``%.2f``, ``format_number`` rounds the exact binary value, with ties to even.
    """
    accuracy = F.expr("format_number(accuracy, '0.00')")
    return F.format_string(
        ALERT_FORMAT, "ticker", format_price("close"), "side", "prediction", accuracy
    )
