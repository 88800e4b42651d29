"""Programme revenue analysis by product, chain, seller and category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lag, lit, when

from shelftally.functions.money import (
    VALUE_COLUMNS,
    coalesce_to_zero,
    safe_divide,
    total,
    sum_units,
    sum_values,
)
from shelftally.functions.months import split_period, period_to_year
from shelftally.operators.joins import join_on
from shelftally.operators.ranking import add_running_sums, get_top_n_per_group
from shelftally.plans.kpis.programme import Programme, expand_by_month
from shelftally.plans.reconciliation.products import mark_focus_items
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize
from shelftally.sources.schemas import FOCUS
from shelftally.sources.tables import Source

# A chain gets the first class whose threshold exceeds the revenue share (%) of the chains above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products_per_bu(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES, count: int = 10
) -> DataFrame:
    """Return the top ``count`` barcodes by revenue per BU and month, with share and focus flag."""
    programme = Programme.load(spark, source, rules)
    month_keys = ["bu", "period"]
    product_totals = materialize(
        programme.facts("ean_regular")
        .groupBy(*month_keys, "ean_regular")
        .agg(total("faturamento").alias("faturamento"), sum_units().alias("quantidade"))
    )
    monthly_totals = product_totals.groupBy(*month_keys).agg(
        total("faturamento").alias("month_total")
    )
    return (
        get_top_n_per_group(
            product_totals,
            [desc("faturamento"), "ean_regular"],
            "rank_no",
            month_keys,
            count,
        )
        .join(monthly_totals, month_keys)
        .transform(mark_focus_items, programme.tables[FOCUS])
        .select(
            "bu",
            *split_period(),
            "rank_no",
            "ean_regular",
            "faturamento",
            col("quantidade").cast("bigint"),
            safe_divide(col("faturamento"), col("month_total")).alias("revenue_share"),
            "sortimento",
        )
    )


def chain_abc_classes(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Classify chains as A, B or C by their cumulative share of each BU's annual revenue.

    Class A contains the chains that make up the first 80%, and B the next 15%. Chains without
    positive annual revenue are excluded.
    """
    revenue = col("faturamento")
    chain_totals = (
        Programme.load(spark, source, rules)
        .facts()
        .groupBy("bu", period_to_year(col("period")).alias("ano"), "chain_id")
        .agg(total(revenue).alias("faturamento"))
        .filter(revenue > 0)
    )
    sum_exprs = {"rank_no": lit(1).cast("bigint"), "cumulative": revenue}
    ranked_chains = add_running_sums(
        chain_totals, [revenue.desc(), "chain_id"], ["bu", "ano"], sum_exprs
    )
    preceding_revenue = col("cumulative") - revenue
    total_revenue = col("cumulative_total")
    class_exprs = [
        when(preceding_revenue * 100 < total_revenue * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked_chains.select(
        *chain_totals.columns,
        "rank_no",
        safe_divide(col("cumulative"), total_revenue).alias("cumulative_share"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def invoicing_gap_by_seller(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the sold value that was not invoiced, per seller and month.

    Only lines with a positive sold value are included. Over-invoiced lines do not offset the
    shortfall of other lines.
    """
    sold, invoiced = map(col, VALUE_COLUMNS)
    count_exprs = {
        "line_count": F.count("*"),
        "uninvoiced_lines": count_if(invoiced <= 0),
        "short_lines": count_if((invoiced > 0) & (invoiced < sold)),
    }
    store_totals = Programme.load(spark, source, rules).per_store(
        ("period", "codigo_rca"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
        *sum_values(),
        total(sold - invoiced, where=sold > invoiced).alias("shortfall"),
        where=col("vlr_venda") > 0,
    )
    seller_totals = store_totals.groupBy("codigo_rca", *split_period()).agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        *sum_values(),
        total("shortfall").alias("shortfall"),
    )
    return seller_totals.withColumn("fill_rate", safe_divide(invoiced, sold))


def _growth_since(baseline_column: str) -> Column:
    baseline = col(baseline_column)
    return when(baseline > 0, safe_divide(col("faturamento") - baseline, baseline))


def category_growth(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each category."""
    category_keys = ["bu", "ppa"]
    monthly_totals = materialize(
        Programme.load(spark, source, rules)
        .facts("ppa")
        .groupBy(*category_keys, "period")
        .agg(total("faturamento").alias("faturamento"))
    )
    grid = expand_by_month(
        monthly_totals.select(*category_keys).distinct(), monthly_totals
    )
    category_window = Window.partitionBy(*category_keys).orderBy("period")
    return (
        join_on(grid, monthly_totals, [*category_keys, "period"], "left")
        .withColumn("faturamento", coalesce_to_zero("faturamento"))
        .select(
            *category_keys,
            *split_period(),
            "faturamento",
            lag("faturamento", 1).over(category_window).alias("previous_month"),
            lag("faturamento", 12).over(category_window).alias("previous_year"),
        )
        .withColumn("growth_month", _growth_since("previous_month"))
        .withColumn("growth_year", _growth_since("previous_year"))
    )
