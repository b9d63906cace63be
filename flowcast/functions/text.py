"""Text parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a plain decimal number may use: digits, a sign and a decimal point.
# Text made only of these that also casts to a double has the shape
# [+-]?(digits[.digits] | .digits): no exponent, no "nan"/"inf" spellings.
DECIMAL_CHARS = "0123456789+-."

# A URL scheme: letters, then "://", in any case.
URL_SCHEME = r"^[A-Za-z]+://"


def parse_decimal(col: Column | str) -> Column:
    """Text to double when it is a plain, finite decimal number after trimming spaces; else null.

    Spark's own cast also accepts ``NaN``, ``Infinity`` and exponents, so the
    trimmed text must consist of digits, sign and point only; the cast then
    rejects misplaced signs and points. A character check instead of a regular
    expression keeps this cheap on every raw row.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    value = text.try_cast("double")
    plain = F.translate(text, DECIMAL_CHARS, "") == F.lit("")
    return F.when(plain & (F.abs(value) < F.lit(float("inf"))), value)


def fixed_decimals(col: Column | str, digits: int) -> Column:
    """A number as text with exactly ``digits`` decimals, rounded half to even; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", F.bround(c.cast("double"), digits)))


def clock_label(seconds: Column | str) -> Column:
    """Seconds as ``MM:SS.ss``; minutes take at least two digits and do not wrap at 60."""
    t = F.col(seconds) if isinstance(seconds, str) else seconds
    minutes = F.floor(t / 60)
    rest = t - minutes * 60
    return F.format_string("%02d:%05.2f", minutes, rest)


def with_scheme(url: Column | str, default_scheme: str = "https://") -> Column:
    """The URL unchanged when it already has a scheme, else with ``default_scheme`` in front."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.rlike(URL_SCHEME), u).otherwise(F.concat(F.lit(default_scheme), u))
