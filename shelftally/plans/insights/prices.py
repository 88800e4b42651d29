"""Detect unit price outliers that suggest a wrong quantity, such as boxes entered as units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from shelftally.functions.cells import is_digit_string
from shelftally.functions.money import to_cents
from shelftally.functions.months import is_valid_month
from shelftally.operators.filters import keep_where
from shelftally.operators.joins import Dimension
from shelftally.operators.ranking import add_running_sums
from shelftally.session import materialize
from shelftally.sources.schemas import SALES
from shelftally.sources.tables import InputTables, Source

_GROUP_KEYS = ["ean_regular", "ano"]
_WIDE_DECIMAL = "DECIMAL(19, 0)"


def _with_exact_price(prices: DataFrame) -> DataFrame:
    """Add ``price``, an exact sort key for ``cents / quantidade``; a double would lose precision.

    The key holds the integer quotient and two fractional digits in base 2^63, enough to distinguish
    any two ratios of 64-bit integers.
    """
    shifted = f"CAST(cents % quantidade AS {_WIDE_DECIMAL}) * {2**63}BD"
    shifted_twice = f"CAST({shifted} % quantidade AS {_WIDE_DECIMAL}) * {2**63}BD"
    digits = ", ".join(
        f"{part} DIV quantidade" for part in ("cents", shifted, shifted_twice)
    )
    return prices.withColumn("price", expr(f"array({digits})"))


def _compute_lower_medians(lines: DataFrame, min_lines: int) -> DataFrame:
    """Compute each group's lower median price as a fraction, from cumulative price counts."""
    prices = _with_exact_price(
        lines.groupBy(*_GROUP_KEYS, "cents", "quantidade").count()
    )
    cumulative = add_running_sums(
        prices, ["price", "quantidade"], _GROUP_KEYS, {"seen": col("count")}
    )
    is_median = expr("(seen_total + 1) DIV 2 BETWEEN seen - count + 1 AND seen")
    medians = cumulative.filter(is_median & (col("seen_total") >= min_lines))
    return medians.selectExpr(
        *_GROUP_KEYS, "cents AS median_cents", "quantidade AS median_units"
    )


def unit_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their barcode's yearly median.

    Only lines with a positive quantity and sale amount are considered, and only barcodes with at
    least ``min_lines`` such lines in the year. Medians and comparisons are exact.
    """
    is_valid = (
        is_valid_month()
        & is_digit_string("ean_regular")
        & expr("vlr_venda > 0 AND quantidade > 0")
    )
    lines = keep_where(InputTables(spark, source)[SALES], is_valid)
    lines = lines.withColumn("cents", to_cents("vlr_venda"))
    medians = Dimension(
        materialize(_compute_lower_medians(lines, min_lines)), _GROUP_KEYS
    )
    scaled_price = expr(
        f"CAST(cents AS {_WIDE_DECIMAL}) * CAST(median_units AS {_WIDE_DECIMAL})"
    )
    scaled_median = expr(
        f"CAST(median_cents AS {_WIDE_DECIMAL}) * CAST(quantidade AS {_WIDE_DECIMAL})"
    )
    direction = when(scaled_price > scaled_median * factor, "high").when(
        scaled_price * factor < scaled_median, "low"
    )
    outliers = medians.attach(lines, spread_by="line_id").filter(direction.isNotNull())
    return outliers.select(
        "line_id",
        *_GROUP_KEYS,
        expr("vlr_venda / quantidade").alias("unit_price"),
        expr("median_cents / 100 / median_units").alias("median_price"),
        direction.alias("direction"),
    )
