"""Strict text parsers. Invalid input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, make_valid_utf8, when

PADDING = " \t\r\n"

# Spark's casts are too lenient for log parsing: they accept 'NaN', '1d' and control characters.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line endings from `text`."""
    return btrim(text, lit(PADDING))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def matches_pattern(text: Column, pattern: str, padded: bool = True) -> Column:
    """Return whether `text` fully matches `pattern`, allowing surrounding whitespace if `padded` is true."""
    padding = f"[{PADDING}]*+" if padded else ""
    return text.rlike(rf"\A{padding}(?:{pattern}){padding}\z")


def to_integer(text: Column, data_type: str = "int", padded: bool = True) -> Column:
    """Parse optionally signed ASCII digits as an integer. Return null if invalid or out of range for `data_type`."""
    return when(matches_pattern(text, _INTEGER_PATTERN, padded), text).try_cast(
        data_type
    )


def to_finite_double(text: Column) -> Column:
    """Parse a decimal with optional exponent and padding as a double. Return null if invalid or not finite."""
    number = when(matches_pattern(text, _DECIMAL_PATTERN), text).try_cast("double")
    # Multiply instead of returning the number from the `when` branch, which would parse the text twice.
    return number * when(F.abs(number) < float("inf"), 1.0)


def null_if_not_finite(number: Column) -> Column:
    """Return `number`, or null if it is infinite or NaN. Spark orders NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)
