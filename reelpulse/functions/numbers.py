"""Parsing of years and running times, and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from reelpulse.functions.text import WHITESPACE_CLASS, col_of, ustrip

# A year as the batch path reads it: optional ASCII white space, an optional
# sign, digits, an optional fraction that is dropped, optional white space.
_YEAR_NUMBER = r"^[\x00-\x20]*([+-]?[0-9]+)(?:\.[0-9]*)?[\x00-\x20]*$"


def year_as_int(c: str | Column) -> Column:
    """Integer year, or NULL; ``" 2019"`` and ``"2019.0"`` both give 2019."""
    return F.regexp_extract(col_of(c), _YEAR_NUMBER, 1).try_cast("int")


def digits_only(c: str | Column) -> Column:
    """True when the stripped value is a non-empty run of ASCII digits."""
    return F.coalesce(ustrip(c).rlike("^[0-9]+$"), F.lit(False))


def minutes_strict(duration: str | Column) -> Column:
    """Leading digits of the stripped duration when followed, after optional
    white space, by ``min`` in any case; otherwise NULL."""
    pattern = r"(?i)^([0-9]+)" + WHITESPACE_CLASS + "*min"
    extracted = F.regexp_extract(ustrip(duration), pattern, 1)
    return F.when(extracted != "", extracted.try_cast("bigint"))


def minutes_loose(duration: str | Column) -> Column:
    """The first run of ASCII digits anywhere in the duration, whatever follows."""
    extracted = F.regexp_extract(col_of(duration), r"([0-9]+)", 1)
    return F.when(extracted != "", extracted.try_cast("int"))


def mean_half_up(total: str | Column, n: str | Column, places: int = 2) -> Column:
    """``total / n`` rounded half up to ``places`` decimals with integer
    arithmetic, so every engine agrees on ties (both inputs non-negative)."""
    scale = 10 ** places
    t, c = col_of(total).cast("bigint"), col_of(n).cast("bigint")
    return F.when(c > 0, int_div(2 * scale * t + c, 2 * c) / F.lit(float(scale)))


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two integral columns (SQL ``div``)."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))
