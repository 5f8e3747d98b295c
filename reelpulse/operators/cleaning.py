"""Cleaning rules of the two catalog paths.

The batch path keeps titles whose type, genres, year and country are present
(an empty string counts as present) and whose year reads as an integer from
1950 to 2023. The report path instead strips fields and only asks that the
fields each report uses are non-blank; its filters live with the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.functions.numbers import digits_only, year_as_int
from reelpulse.functions.text import is_filled, ustrip

REQUIRED_FIELDS = ["type", "listed_in", "release_year", "country"]
YEAR_FIRST, YEAR_LAST = 1950, 2023


def rejection_reason(year_first: int = YEAR_FIRST, year_last: int = YEAR_LAST) -> Column:
    """First batch-cleaning rule a row fails, or NULL for a clean row."""
    year = year_as_int("release_year")
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    for field in REQUIRED_FIELDS:
        reason = reason.when(F.col(field).isNull(), F.lit(f"missing_{field}"))
    return (
        reason.when(year.isNull(), F.lit("bad_year"))
        .when(~year.between(year_first, year_last), F.lit("year_out_of_range"))
    )


def is_clean(year_first: int = YEAR_FIRST, year_last: int = YEAR_LAST) -> Column:
    return rejection_reason(year_first, year_last).isNull()


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL; empty strings are kept."""
    return df.dropna(subset=columns or REQUIRED_FIELDS)


def filter_year_range(df: DataFrame, year_first: int = YEAR_FIRST, year_last: int = YEAR_LAST,
                      column: str = "release_year") -> DataFrame:
    """Read the year as an integer (``" 2019"`` and ``"2019.0"`` give 2019)
    and keep the inclusive range; a year that does not read is dropped."""
    year = year_as_int(column)
    return df.where(year.between(year_first, year_last)).withColumn(column, year)


def require_nonblank(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose ``columns`` all hold something besides white space."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_filled(c)
    return df.where(cond)


def require_digits(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose stripped ``column`` is made only of ASCII digits."""
    return df.where(digits_only(column))


def filter_type(df: DataFrame, value: str = "Movie", strip: bool = False, column: str = "type") -> DataFrame:
    """Exact, case-sensitive type match; ``strip`` compares the stripped value."""
    c = ustrip(column) if strip else F.col(column)
    return df.where(c == F.lit(value))


def clean_catalog(titles: DataFrame, year_first: int = YEAR_FIRST, year_last: int = YEAR_LAST) -> DataFrame:
    """Clean titles with ``release_year`` as an integer; other columns as stored."""
    return filter_year_range(drop_incomplete(titles, REQUIRED_FIELDS), year_first, year_last)


def catalog_rejects(titles: DataFrame, year_first: int = YEAR_FIRST, year_last: int = YEAR_LAST) -> DataFrame:
    """``(show_id, reason)`` for every row the batch cleaning drops."""
    return (
        titles.select("show_id", rejection_reason(year_first, year_last).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_counts(titles: DataFrame, year_first: int = YEAR_FIRST, year_last: int = YEAR_LAST) -> DataFrame:
    """Rows before and after cleaning, counted in a single pass."""
    return titles.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(is_clean(year_first, year_last)).alias("n_clean"),
    )
