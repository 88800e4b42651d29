"""Monthly purchase totals and activation status (*positivado*) per store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelftally.functions.money import unpivot_value_types, sum_values
from shelftally.functions.months import in_rolling_windows, latest_period, split_period
from shelftally.operators.grouping import in_even_tasks
from shelftally.plans.kpis.programme import (
    STORE_COLUMNS,
    Programme,
    meets_activation_threshold,
    in_segment,
    exclude_wholesalers,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.sources.tables import Source

CONSOLIDATED_KEY = ("cnpj", "bu", "ano", "mes_num", "tipo_vlr")
CONSOLIDATED_SCHEMA = (
    "cnpj string, bu string, ano bigint, mes_num bigint, tipo_vlr string, "
    "chain_id string, tipo string, classificacao_pdv string, "
    "valor decimal(28,2), meta_positivada bigint, positivado bigint"
)


def build_consolidated_base(
    programme: Programme, totals: DataFrame | None = None
) -> DataFrame:
    """Build the consolidated base table, reusing ``totals`` per store, BU and month if provided."""
    totals = programme.totals() if totals is None else totals
    return unpivot_value_types(programme.with_minimum(totals)).select(
        *programme.scope,
        "cnpj",
        "bu",
        *split_period(),
        "tipo_vlr",
        *STORE_COLUMNS,
        "valor",
        "meta_positivada",
        meets_activation_threshold("valor").cast("bigint").alias("positivado"),
    )


def compute_numeric_store_windows(
    programme: Programme, facts: DataFrame, *by: str
) -> DataFrame:
    """Sum numeric store values per rolling window (``valor``) and closing month (``valor_mes``)."""
    rules = programme.rules
    window_totals = (
        facts.filter(in_segment(rules.numeric_segment))
        .transform(in_even_tasks, [*by, "cnpj", "bu"], rules.numeric_months)
        .transform(in_rolling_windows, rules.numeric_months)
        .groupBy(*by, "cnpj", "bu", "period")
        .agg(*sum_values(), *sum_values("_mes", where=col("in_closing_month")))
    )
    return unpivot_value_types(
        programme.with_minimum(window_totals), suffixes=("", "_mes")
    )


def unpivot_values(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Unpivot each programme line into sold and invoiced value rows, labelled by ``tipo_vlr``."""
    lines = unpivot_value_types(Programme.load(spark, source, rules).lines())
    return lines.select("line_id", "tipo_vlr", "cnpj", "bu", "ano", "mes_num", "valor")


def consolidate_store_bu(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Sum purchases by store, BU, month and value type, and flag totals that meet the minimum."""
    return build_consolidated_base(Programme.load(spark, source, rules))


def rolling_bimester(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Sum each numeric store's purchases over a rolling two-month window and flag activation.

    Each window is keyed by its closing month. The monthly minimum applies to the window total and
    is not doubled.
    """
    programme = Programme.load(spark, source, rules)
    facts = programme.segment_totals(rules.numeric_segment, sum_values())
    window_totals = compute_numeric_store_windows(programme, facts)
    return window_totals.filter(col("period") <= latest_period(facts)).select(
        "cnpj",
        "bu",
        *split_period(),
        "tipo_vlr",
        "valor_mes",
        "valor",
        meets_activation_threshold("valor").cast("bigint").alias("positivado"),
    )


def item_activation(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Flag item activation for each retail store, barcode and month with purchases.

    Activation requires at least ``rules.min_units`` units (three by default), net of returns. It
    is evaluated for both the month and the rolling two-month window.
    """
    totals = exclude_wholesalers(
        Programme.load(spark, source, rules).totals("ean_regular"), rules
    )
    # Each window partition has one row per month, so its size is bounded by the number of months.
    item_window = Window.partitionBy("cnpj", "ean_regular").orderBy("period")
    rolling_units = F.sum("quantidade").over(
        item_window.rangeBetween(1 - rules.numeric_months, 0)
    )
    return totals.withColumn("rolling", rolling_units).select(
        "cnpj",
        "ean_regular",
        *split_period(),
        "bu",
        col("quantidade").cast("bigint"),
        (col("quantidade") >= rules.min_units).cast("bigint").alias("positivado"),
        col("rolling").cast("bigint").alias("quantidade_bimestre"),
        (col("rolling") >= rules.min_units).cast("bigint").alias("positivado_bimestre"),
    )
