"""Mismatch reports for unlisted barcodes, unregistered buyers, and idle products and stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    max_by,
    nullifzero,
    struct,
    when,
)

from shelftally.functions.money import coalesce_to_zero, total, with_decimal_values
from shelftally.functions.months import latest_period, month_label, to_period
from shelftally.operators.grouping import most_frequent, get_first_per_key
from shelftally.operators.joins import Dimension, build_key_lookup, mark_members
from shelftally.operators.ranking import number_rows
from shelftally.plans.kpis.programme import Programme
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize
from shelftally.sources.schemas import CATALOG, REGISTRY, SALES
from shelftally.sources.tables import InputTables, Source

# A product or store is idle if it has no sales in this many of the most recent months.
IDLE_MONTHS = 2


def unlisted_barcodes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sold barcodes missing from the catalog by revenue, to prioritize which to add.

    ``usual_codigo`` is the barcode's most frequent product code and helps identify the product.
    """
    tables = InputTables(spark, source)
    catalog_lookup = build_key_lookup(tables[CATALOG], "ean_regular", "listed")
    unmatched_lines = with_decimal_values(
        catalog_lookup.attach(tables[SALES], "left_anti", spread_by="line_id")
    )
    group_keys = ["ean_regular", "cnpj", "codigo"]
    by_buyer = col("by_buyer")
    barcodes = (
        unmatched_lines.filter("ean_regular IS NOT NULL")
        .withColumn("codigo", nullifzero("codigo"))
        .groupingSets([["ean_regular", "cnpj"], ["ean_regular", "codigo"]], *group_keys)
        .agg(
            (grouping("cnpj") == 0).alias("by_buyer"),
            count("*").alias("lines"),
            total("faturamento").alias("faturamento"),
            F.max(to_period()).alias("period"),
        )
        .groupBy("ean_regular")
        .agg(
            F.sum(when(by_buyer, col("lines"))).alias("line_count"),
            count("cnpj").alias("buyer_count"),
            total("faturamento", where=by_buyer).alias("faturamento"),
            F.max(month_label("period")).alias("last_month"),
            most_frequent("codigo", "lines").alias("usual_codigo"),
        )
    )
    return number_rows(barcodes, [desc("faturamento"), "ean_regular"], "rank_no")


def unregistered_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the buyers missing from the registry by their spend on listed products.

    ``codigo_rca`` is the buyer's most recent seller, who is responsible for enrolling it.
    """
    tables = InputTables(spark, source)
    catalog_lookup = build_key_lookup(tables[CATALOG], "ean_regular", "listed")
    arrival_order = when(
        col("codigo_rca").isNotNull(), struct("received_at", "line_id")
    )
    # Avoid an anti join: Spark would push it down to the sales lines, where hot buyer keys cause skew.
    tax_ids = tables[SALES].select("cnpj").distinct()
    tax_ids = mark_members(tax_ids, tables[REGISTRY].select("cnpj"), "registered")
    unregistered_ids = Dimension(
        materialize(tax_ids.filter("registered = 0").select("cnpj")), ["cnpj"]
    )
    unmatched_lines = unregistered_ids.attach(
        tables[SALES], "left_semi", spread_by="line_id"
    )
    buyers = (
        catalog_lookup.attach(
            with_decimal_values(unmatched_lines), "left", spread_by="line_id"
        )
        .groupBy("cnpj")
        .agg(
            count("*").alias("line_count"),
            total("faturamento").alias("faturamento"),
            total("faturamento", where=col("listed")).alias("listed_faturamento"),
            max_by("codigo_rca", arrival_order).alias("codigo_rca"),
        )
    )
    return number_rows(buyers, [desc("listed_faturamento"), "cnpj"], "rank_no")


def _is_idle(max_period: Column) -> Column:
    return col("period").isNull() | (col("period") <= max_period - IDLE_MONTHS)


def unsold_products(spark: SparkSession, source: Source) -> DataFrame:
    """List the catalog products that have never sold or have no sales in the latest two months."""
    tables = InputTables(spark, source)
    last_sales = materialize(
        tables[SALES].groupBy("ean_regular").agg(F.max(to_period()).alias("period"))
    )
    max_period = latest_period(last_sales)
    return (
        get_first_per_key(tables[CATALOG], ["ean_regular"])
        .join(last_sales, "ean_regular", "left")
        .filter(_is_idle(max_period))
        .select(
            "ean_regular",
            "bu",
            "ppa",
            when(col("period").isNull(), "never_sold")
            .otherwise("stopped")
            .alias("status"),
            month_label("period").alias("last_month"),
            (max_period - col("period")).alias("months_idle"),
        )
    )


def idle_stores(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List the enrolled stores with no purchases from a BU, either ever or in the latest two months."""
    programme = Programme.load(spark, source, rules)
    history = programme.per_store(
        (), F.max("period").alias("period"), total("faturamento").alias("faturamento")
    )
    history = materialize(history.select("cnpj", "bu", "period", "faturamento"))
    return (
        programme.enrolments()
        .join(history, ["cnpj", "bu"], "left")
        .filter(_is_idle(latest_period(history)))
        .select(
            "cnpj",
            "bu",
            "chain_id",
            "tipo",
            when(col("period").isNull(), "never_bought")
            .otherwise("stopped")
            .alias("status"),
            month_label("period").alias("last_month"),
            coalesce_to_zero("faturamento").alias("past_faturamento"),
        )
    )
