"""Assortment KPIs: the number of programme items and categories that buyers stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from shelftally.functions.money import sum_units
from shelftally.functions.months import in_rolling_windows, split_period
from shelftally.operators.grouping import in_even_tasks
from shelftally.plans.kpis.programme import Programme, in_segment, build_month_grid
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.sources.tables import Source

WEIGHTED_DETAIL_COLUMNS = ("focus_item",)
NUMERIC_DETAIL_COLUMNS = ("numeric_category", "numeric_barcode")


def weighted_item_counts(programme: Programme, facts: DataFrame, *by: str) -> DataFrame:
    """Compute ``activated_items`` and ``chain_count`` for months with an activated focus item."""
    rules = programme.rules
    month_keys = [*by, "bu", "period"]
    return (
        facts.filter(in_segment(rules.weighted_segment) & col("focus_item").isNotNull())
        .transform(in_even_tasks, [*month_keys, rules.weighted_unit])
        .groupBy(*month_keys, rules.weighted_unit, "focus_item")
        .agg(sum_units().alias("units"))
        .filter(col("units") >= rules.min_units)
        .groupBy(*month_keys, rules.weighted_unit)
        .count()
        .groupBy(*month_keys)
        .agg(F.sum("count").alias("activated_items"), count("*").alias("chain_count"))
    )


def numeric_category_counts(
    programme: Programme, facts: DataFrame, *by: str
) -> DataFrame:
    """Compute ``activated_categories`` and ``store_count`` for rolling windows with activations."""
    rules = programme.rules
    window_keys = [*by, "bu", "period"]
    return (
        facts.filter(
            in_segment(rules.numeric_segment) & col("numeric_category").isNotNull()
        )
        .transform(in_even_tasks, [*by, "cnpj", "bu"], rules.numeric_months)
        .transform(in_rolling_windows, rules.numeric_months)
        .groupBy(*window_keys, "cnpj", *NUMERIC_DETAIL_COLUMNS)
        .agg(sum_units().alias("units"))
        .filter(col("units") >= rules.min_units)
        .groupBy(*window_keys, "cnpj")
        .agg(count_distinct("numeric_category").alias("count"))
        .groupBy(*window_keys)
        .agg(
            F.sum("count").alias("activated_categories"),
            count("*").alias("store_count"),
        )
    )


def _fill_missing_months(
    counts: DataFrame, facts: DataFrame, rules: Rules
) -> DataFrame:
    measures = [
        zeroifnull(name).alias(name) for name in counts.drop("bu", "period").columns
    ]
    monthly_counts = build_month_grid(facts, rules).join(
        counts, ["bu", "period"], "left"
    )
    return monthly_counts.select("bu", *split_period(), *measures)


def weighted_assortment(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the focus items activated by weighted chains, per BU and month.

    Activation requires at least ``rules.min_units`` units (three by default), net of returns.
    Alternate barcodes are mapped to their focus item.
    """
    programme = Programme.load(spark, source, rules)
    total_units = sum_units().alias("quantidade")
    facts = programme.segment_totals(
        rules.weighted_segment, [total_units], *WEIGHTED_DETAIL_COLUMNS
    )
    return _fill_missing_months(weighted_item_counts(programme, facts), facts, rules)


def numeric_assortment(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the listed categories activated by numeric stores, per BU and rolling two-month window.

    Activation requires at least ``rules.min_units`` units (three by default) of a single barcode.
    Units are not summed across barcodes.
    """
    programme = Programme.load(spark, source, rules)
    total_units = sum_units().alias("quantidade")
    facts = programme.segment_totals(
        rules.numeric_segment, [total_units], *NUMERIC_DETAIL_COLUMNS
    )
    return _fill_missing_months(numeric_category_counts(programme, facts), facts, rules)
