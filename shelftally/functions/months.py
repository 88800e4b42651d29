"""Encode calendar months as an integer ``period`` so month arithmetic works across years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, lit, when


def is_valid_month() -> Column:
    """Check that the typed ``ano`` is a four-digit year and ``mes_num`` is a valid month."""
    return expr("ano BETWEEN 1000 AND 9999 AND mes_num BETWEEN 1 AND 12")


def to_period() -> Column:
    """Return the number of months since the start of year 0, or null for an invalid month."""
    return when(is_valid_month(), expr("ano * 12 + mes_num - 1"))


def period_to_year(period: Column) -> Column:
    """Return the calendar year of a period."""
    return floor(period / 12)


def period_to_month(period: Column) -> Column:
    """Return the calendar month (1 to 12) of a period."""
    return (period % 12 + 1).cast("bigint")


def split_period(column: str = "period") -> list[Column]:
    """Split a period into ``ano`` and ``mes_num`` columns."""
    return [
        period_to_year(col(column)).alias("ano"),
        period_to_month(col(column)).alias("mes_num"),
    ]


def month_label(column: str) -> Column:
    """Convert a period to a YYYYMM label, e.g. 202603 for March 2026."""
    return period_to_year(col(column)) * 100 + period_to_month(col(column))


def label_to_period(label: int) -> int:
    """Convert a YYYYMM label such as 202603 to a period."""
    year, month = divmod(label, 100)
    if not (1000 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"{label} is not a month; write March 2026 as 202603")
    return year * 12 + month - 1


def date_to_period(date: Column) -> Column:
    """Return the period that contains a date."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def latest_period(df: DataFrame, column: str = "period") -> Column:
    """Return the latest period in ``df`` as a scalar subquery, usable in any other DataFrame."""
    return df.agg(F.max(column)).scalar()


def in_rolling_windows(facts: DataFrame, months: int) -> DataFrame:
    """Explode each row into every rolling window of ``months`` months that contains it.

    ``period`` becomes the window's closing month, and ``in_closing_month`` flags rows from that
    month. Unlike a window frame, this also produces windows whose closing month has no rows.
    """
    month_offset = explode(array(*[lit(months_back) for months_back in range(months)]))
    return (
        facts.select("*", month_offset.alias("_age"))
        .withColumns(
            {"period": expr("period + _age"), "in_closing_month": expr("_age = 0")}
        )
        .drop("_age")
    )
