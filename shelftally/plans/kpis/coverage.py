"""Coverage KPIs: the number of buyers that meet a BU's minimum purchase value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    when,
    zeroifnull,
)

from shelftally.functions.money import VALUE_TYPES, unpivot_value_types, sum_values
from shelftally.functions.months import split_period
from shelftally.operators.grouping import in_even_tasks
from shelftally.plans.kpis.consolidation import compute_numeric_store_windows
from shelftally.plans.kpis.programme import (
    Programme,
    meets_activation_threshold,
    in_segment,
    build_month_grid,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.sources.tables import Source

_GRID_KEYS = ["bu", "period", "tipo_vlr"]


def weighted_buyer_counts(
    programme: Programme, facts: DataFrame, *by: str
) -> DataFrame:
    """Compute ``buying_chains`` and ``activated_chains`` for months with weighted sales."""
    rules = programme.rules
    chain_month_keys = [*by, rules.weighted_unit, "bu", "period"]
    chain_totals = (
        facts.filter(in_segment(rules.weighted_segment))
        .transform(in_even_tasks, chain_month_keys)
        .groupBy(*chain_month_keys)
        .agg(*sum_values())
    )
    return (
        unpivot_value_types(programme.with_minimum(chain_totals))
        .groupBy(*by, *_GRID_KEYS)
        .agg(
            count("*").alias("buying_chains"),
            count_if(meets_activation_threshold("valor")).alias("activated_chains"),
        )
    )


def numeric_buyer_counts(programme: Programme, facts: DataFrame, *by: str) -> DataFrame:
    """Compute ``activated_month`` and ``activated_bimester`` for windows with numeric sales."""
    return (
        compute_numeric_store_windows(programme, facts, *by)
        .groupBy(*by, *_GRID_KEYS)
        .agg(
            count_if(meets_activation_threshold("valor_mes")).alias("activated_month"),
            count_if(meets_activation_threshold("valor")).alias("activated_bimester"),
        )
    )


def _fill_missing_months(
    counts: DataFrame, facts: DataFrame, rules: Rules
) -> DataFrame:
    grid = build_month_grid(facts, rules).withColumn(
        "tipo_vlr", explode(lit(list(VALUE_TYPES)))
    )
    measures = [
        zeroifnull(name).alias(name)
        for name in counts.columns
        if name not in _GRID_KEYS
    ]
    return grid.join(counts, _GRID_KEYS, "left").select(
        "bu", *split_period(), "tipo_vlr", *measures
    )


def weighted_coverage(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the weighted chains with purchases and those that meet the BU's minimum, per month.

    Purchases are summed across a chain's weighted stores, so a chain can be activated even if no
    individual store meets the minimum.
    """
    programme = Programme.load(spark, source, rules)
    facts = programme.segment_totals(rules.weighted_segment, sum_values())
    return _fill_missing_months(weighted_buyer_counts(programme, facts), facts, rules)


def numeric_coverage(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count activated numeric stores per month and per trailing two-month window.

    ``enrolled_stores`` is the number of stores eligible for activation.
    """
    programme = Programme.load(spark, source, rules)
    facts = programme.segment_totals(rules.numeric_segment, sum_values())
    enrolled_stores = (
        programme.enrolments()
        .filter(in_segment(rules.numeric_segment))
        .groupBy("bu")
        .agg(count("*").alias("enrolled_stores"))
    )
    counts = _fill_missing_months(numeric_buyer_counts(programme, facts), facts, rules)
    return counts.join(enrolled_stores, "bu", "left").fillna(0, ["enrolled_stores"])


def coverage_rule_variants(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    percentages: Sequence[int] = (0, 50, 100, 150, 200),
) -> DataFrame:
    """Compute weighted coverage under each rule variant to help identify the intended one.

    Variants differ in the counting unit (chain or store), the threshold (a percentage of the BU's
    minimum) and the comparison (``at_least`` or ``strictly_above``).
    """
    programme = Programme.load(spark, source, rules)
    month_keys = ["bu", "period"]
    counting_unit = when(grouping("cnpj") == 1, "chain").otherwise("store")
    buyer_totals = (
        programme.facts()
        .filter(in_segment(rules.weighted_segment))
        .groupingSets(
            [[*month_keys, "chain_id"], [*month_keys, "cnpj"]],
            *month_keys,
            "chain_id",
            "cnpj"
        )
        .agg(counting_unit.alias("counting_unit"), *sum_values())
    )
    value_cents = col("valor") * 100
    has_positive_total = col("valor") > 0
    threshold_cents = zeroifnull("meta_positivada").cast("decimal(19,0)") * col(
        "minimum_pct"
    )
    return (
        unpivot_value_types(programme.with_minimum(buyer_totals))
        .withColumn(
            "minimum_pct", explode(lit(list(percentages)).cast("array<bigint>"))
        )
        .groupBy("bu", *split_period(), "tipo_vlr", "counting_unit", "minimum_pct")
        .agg(
            count_if(has_positive_total & (value_cents >= threshold_cents)).alias(
                "at_least"
            ),
            count_if(has_positive_total & (value_cents > threshold_cents)).alias(
                "strictly_above"
            ),
        )
    )
