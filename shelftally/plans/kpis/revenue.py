"""Programme revenue by BU and month, and its split by channel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shelftally.functions.money import (
    TOTAL_TYPE,
    coalesce_to_zero,
    unpivot_value_types,
    safe_divide,
    sum_values,
)
from shelftally.functions.months import split_period, period_to_year
from shelftally.plans.kpis.programme import Programme, in_segment, build_month_grid
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize
from shelftally.sources.tables import Source


def monthly_revenue(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum both value columns by ``group_cols``, BU and month."""
    return facts.groupBy(*group_cols, "bu", "period").agg(*sum_values())


def year_to_date(amount: Column, *partition_cols: str) -> Column:
    """Return a monthly running total that resets each January, so windows have at most 12 rows."""
    ytd_window = Window.partitionBy(
        *partition_cols, period_to_year(col("period"))
    ).orderBy("period")
    return coalesce_to_zero(F.sum(amount).over(ytd_window))


def revenue_ytd(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute monthly and year-to-date revenue per BU and value type, zero-filling empty months."""
    monthly = materialize(monthly_revenue(Programme.load(spark, source, rules).facts()))
    gap_filled = unpivot_value_types(
        build_month_grid(monthly, rules).join(monthly, ["bu", "period"], "left")
    )
    return gap_filled.select(
        "bu",
        *split_period(),
        "tipo_vlr",
        coalesce_to_zero("valor").alias("valor"),
        year_to_date(gap_filled["valor"], "bu", "tipo_vlr").alias("valor_ytd"),
    )


def wholesale_revenue_split(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the revenue share of wholesalers, which are excluded from coverage and assortment."""
    is_wholesale = in_segment(rules.wholesale_segment)
    store_totals = Programme.load(spark, source, rules).totals()
    monthly_totals = store_totals.groupBy("bu", "period").agg(
        *sum_values(),
        *sum_values("_wholesale", where=is_wholesale),
        count_if(is_wholesale).alias("wholesale_stores"),
        count_if(~is_wholesale).alias("retail_stores"),
    )
    total_revenue = col("valor")
    wholesale_revenue = col("valor_wholesale")
    return unpivot_value_types(monthly_totals, suffixes=("", "_wholesale")).select(
        "bu",
        *split_period(),
        "tipo_vlr",
        total_revenue.alias("total"),
        wholesale_revenue.alias("wholesale"),
        (total_revenue - wholesale_revenue).cast(TOTAL_TYPE).alias("retail"),
        safe_divide(wholesale_revenue, total_revenue).alias("wholesale_share"),
        "wholesale_stores",
        "retail_stores",
    )
