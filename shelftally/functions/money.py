"""Exact money arithmetic. Parsed amounts are doubles rounded to the cent; sums use decimals."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Each sale has a sold and an invoiced value. They are reported separately and never added together.
SOLD = "VENDA"
INVOICED = "FATURAMENTO"
VALUE_TYPES = (SOLD, INVOICED)
VALUE_COLUMNS = tuple(value_type.lower() for value_type in VALUE_TYPES)


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def to_cents(amount: Column | str) -> Column:
    """Convert a parsed amount to integer cents."""
    return rint(_to_column(amount) * 100).cast("bigint")


def to_decimal(amount: Column | str) -> Column:
    """Convert a parsed amount to decimal via cents, as a direct cast stringifies each double."""
    return (to_cents(amount).cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(
        AMOUNT_TYPE
    )


def with_decimal_values(sales_df: DataFrame) -> DataFrame:
    """Add decimal ``venda`` and ``faturamento`` columns to typed sales lines."""
    return sales_df.withColumns(
        {name: to_decimal(f"vlr_{name}") for name in VALUE_COLUMNS}
    )


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching ``where``, or 0 if there are none."""
    return coalesce_to_zero(
        F.sum(amount if where is None else when(where, _to_column(amount)))
    )


def sum_values(suffix: str = "", where: Column | None = None) -> list[Column]:
    """Sum both value columns, aliased as ``venda<suffix>`` and ``faturamento<suffix>``."""
    return [total(name, where).alias(name + suffix) for name in VALUE_COLUMNS]


def sum_units() -> Column:
    """Sum ``quantidade`` as a decimal so that a single extreme value cannot cause an overflow."""
    return F.sum(col("quantidade").cast("decimal(28,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def unpivot_value_types(df: DataFrame, suffixes: Sequence[str] = ("",)) -> DataFrame:
    """Unpivot to long format, with one row per ``tipo_vlr`` (VENDA and FATURAMENTO).

    For each suffix, the pair ``venda<suffix>``, ``faturamento<suffix>`` becomes ``valor<suffix>``.
    Call this after aggregating to avoid shuffling twice as many rows.
    """
    value_structs = [
        struct(
            lit(name.upper()).alias("tipo_vlr"),
            *[col(name + suffix).alias("valor" + suffix) for suffix in suffixes],
        )
        for name in VALUE_COLUMNS
    ]
    wide_columns = [name + suffix for name in VALUE_COLUMNS for suffix in suffixes]
    return df.select("*", inline(array(*value_structs))).drop(*wide_columns)
