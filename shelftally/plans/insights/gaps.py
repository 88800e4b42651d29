"""Spend and units each buyer still needs to reach this month's activation thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, when, zeroifnull

from shelftally.functions.cells import strip_whitespace
from shelftally.functions.money import TOTAL_TYPE, coalesce_to_zero, total, sum_units
from shelftally.functions.months import latest_period
from shelftally.operators.joins import Dimension
from shelftally.operators.ranking import number_rows
from shelftally.plans.kpis.programme import Programme, in_segment
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize
from shelftally.sources.schemas import FOCUS
from shelftally.sources.tables import Source


def activation_gap_list(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Rank each seller's numeric stores not yet activated in the current window by ascending gap.

    A store is assigned to the seller on its latest programme line. ``gap`` is the remaining spend
    required; in a BU without a minimum, the threshold is one cent.
    """
    programme = Programme.load(spark, source, rules)
    is_numeric_store = in_segment(rules.numeric_segment)
    sale = when(
        col("codigo_rca").isNotNull(), struct("period", "line_id", "codigo_rca")
    )
    monthly = programme.per_store(
        ["period"], total("faturamento").alias("valor"), F.max(sale).alias("visit")
    )
    monthly = materialize(
        monthly.select("cnpj", "tipo", "bu", "period", "valor", "visit")
    )
    history = monthly.filter(is_numeric_store)
    sellers = history.groupBy("cnpj").agg(F.max("visit").codigo_rca.alias("codigo_rca"))
    recent_months = history.filter(
        col("period") > latest_period(monthly) - rules.numeric_months
    )
    spend = recent_months.groupBy("cnpj", "bu").agg(total("valor").alias("valor"))
    threshold = greatest(col("meta_positivada").cast(TOTAL_TYPE), expr("0.01BD"))
    gaps = (
        programme.with_minimum(programme.enrolments().filter(is_numeric_store))
        .join(spend, ["cnpj", "bu"], "left")
        .join(sellers, "cnpj", "left")
        .withColumn("valor", coalesce_to_zero("valor"))
        .withColumn("gap", (threshold - col("valor")).cast(TOTAL_TYPE))
        .filter("gap > 0")
        .select("cnpj", "bu", "codigo_rca", "valor", "gap")
    )
    return number_rows(gaps, ["gap", "cnpj", "bu"], "rank_no", within=["codigo_rca"])


def focus_assortment_gaps(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List the focus items that each weighted chain has yet to activate in the latest month.

    A chain's target assortment is the listed focus items of every BU that one of its weighted
    stores is enrolled in, even if the chain has no purchases yet.
    """
    programme = Programme.load(spark, source, rules)
    is_weighted_store = in_segment(rules.weighted_segment)
    buyer_col = rules.weighted_unit
    barcodes = programme.tables[FOCUS].select(
        strip_whitespace("ean_regular").alias("ean_regular")
    )
    items = programme.products.rows.join(barcodes, "ean_regular", "left_semi")
    chains = (
        programme.enrolments()
        .filter(is_weighted_store)
        .select(buyer_col, "bu")
        .distinct()
    )
    purchases = (
        programme.facts(
            "focus_item", where=col("period") == lit(programme.latest_period())
        )
        .filter(is_weighted_store)
        .groupBy(buyer_col, "bu", col("focus_item").alias("ean_regular"))
        .agg(sum_units().alias("quantidade"))
    )
    targets = Dimension(
        items.select("bu", "ean_regular"), ["bu"], sized_by=programme.tables[FOCUS]
    )
    return (
        targets.attach(chains, spread_by=buyer_col)
        .join(purchases, [buyer_col, "bu", "ean_regular"], "left")
        .select(
            buyer_col, "ean_regular", "bu", zeroifnull("quantidade").alias("quantidade")
        )
        .filter(col("quantidade") < rules.min_units)
        .withColumn("quantidade", col("quantidade").cast("bigint"))
        .withColumn("units_missing", rules.min_units - col("quantidade"))
    )
