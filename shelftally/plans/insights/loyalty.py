"""Retention and activation streaks of retail stores, based on invoiced amounts."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    row_number,
    when,
)

from shelftally.functions.money import total
from shelftally.functions.months import latest_period, month_label, split_period
from shelftally.plans.kpis.programme import (
    Programme,
    meets_activation_threshold,
    build_month_grid,
    exclude_wholesalers,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.sources.tables import Source

RETENTION_STATUSES = ("new", "kept", "returned", "lost")


def _get_activated_months(programme: Programme, totals: DataFrame) -> DataFrame:
    retail_totals = exclude_wholesalers(totals, programme.rules)
    return programme.with_minimum(retail_totals).filter(
        meets_activation_threshold("faturamento")
    )


def _store_month_window() -> WindowSpec:
    """Return a window per store and BU, ordered by month and bounded to one row per month."""
    return Window.partitionBy("cnpj", "bu").orderBy("period")


def coverage_movement(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Classify each month's activated stores as new, kept or returned, and count those lost.

    Kept (retained) and lost (churned) stores add up to the previous month's activated stores.
    """
    programme = Programme.load(spark, source, rules)
    totals = programme.stored_totals(["faturamento"])
    month = col("period")
    prev_month, next_month = (
        fn("period").over(_store_month_window()) for fn in (lag, lead)
    )
    status = (
        when(prev_month.isNull(), "new")
        .when(prev_month == month - 1, "kept")
        .otherwise("returned")
    )
    churn_status = when(~next_month.eqNullSafe(month + 1), "lost")
    counts = (
        _get_activated_months(programme, totals)
        .withColumns({"arrival": status, "departure": churn_status})
        .selectExpr(
            "bu",
            "stack(2, period, arrival, period + 1, departure) AS (period, movement)",
        )
        .groupBy("bu", "period")
        .agg(
            *[
                count_if(col("movement") == name).alias(name)
                for name in RETENTION_STATUSES
            ]
        )
    )
    filled = (
        build_month_grid(totals, rules)
        .join(counts, ["bu", "period"], "left")
        .fillna(0, RETENTION_STATUSES)
    )
    return filled.select(
        "bu",
        *split_period(),
        expr("new + kept + returned").alias("active_stores"),
        *[col(name).alias(f"{name}_stores") for name in RETENTION_STATUSES],
    )


def activation_streaks(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find streaks of consecutive activated months per store and BU, and flag the ongoing ones."""
    programme = Programme.load(spark, source, rules)
    totals = programme.stored_totals(["faturamento"])
    # Gaps and islands: the month minus its row number is constant within a streak.
    streak_id = col("period") - row_number().over(_store_month_window())
    return (
        _get_activated_months(programme, totals)
        .withColumn("run", streak_id)
        .groupBy("cnpj", "bu", "run")
        .agg(
            F.min(month_label("period")).alias("first_month"),
            F.max(month_label("period")).alias("last_month"),
            count("*").alias("month_count"),
            total("faturamento").alias("faturamento"),
            F.max("period").alias("last_period"),
        )
        .withColumn("is_current", col("last_period") == latest_period(totals))
        .drop("run", "last_period")
    )
