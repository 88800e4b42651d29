"""Reconcile computed KPIs with the manufacturer's reported figures.

Discrepancies usually arise because the manufacturer interprets a rule differently.
"""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from shelftally.functions.money import SOLD, TOTAL_TYPE, to_decimal, total
from shelftally.operators.joins import join_on
from shelftally.operators.unions import union_with_label
from shelftally.plans.kpis.dashboard import (
    NUMERIC_ASSORTMENT,
    NUMERIC_COVERAGE,
    WEIGHTED_ASSORTMENT,
    WEIGHTED_COVERAGE,
    kpi_facts,
    build_kpi_table,
)
from shelftally.plans.kpis.programme import Programme, build_month_grid
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import FIGURES
from shelftally.sources.tables import InputTables, Source

STANDARD, SOLD_VALUE = "standard", "sold_value"
_COVERAGE_KPIS = WEIGHTED_COVERAGE, NUMERIC_COVERAGE
_ASSORTMENT_KPIS = WEIGHTED_ASSORTMENT, NUMERIC_ASSORTMENT
# Alternative rule interpretations: variant name -> (rule overrides, affected KPIs).
RULE_VARIANTS = {
    "per_store": ({"weighted_unit": "cnpj"}, (WEIGHTED_COVERAGE, WEIGHTED_ASSORTMENT)),
    "single_month": ({"numeric_months": 1}, (NUMERIC_COVERAGE, NUMERIC_ASSORTMENT)),
    "no_minimum": (
        {"minimum_applies": False, "min_units": 1},
        (*_COVERAGE_KPIS, *_ASSORTMENT_KPIS),
    ),
}
# Tie-break order: if variants are equally close to a reported figure, the first is selected.
VARIANTS = (STANDARD, SOLD_VALUE, *RULE_VARIANTS)

_KEY_COLUMNS = ["kpi", "bu", "ano", "mes_num"]


def _compute_values_by_variant(programme: Programme) -> DataFrame:
    """Return one row per KPI, BU and month, with a value column for each rule variant."""
    facts = kpi_facts(programme)
    grid = materialize(build_month_grid(facts, programme.rules))
    kpi_tables = {STANDARD: build_kpi_table(programme, facts, grid=grid)}
    for name, (overrides, kpis) in RULE_VARIANTS.items():
        variant_programme = programme.applied_to(
            rules=replace(programme.rules, **overrides)
        )
        kpi_tables[name] = build_kpi_table(
            variant_programme, facts, kpis=kpis, grid=grid
        )

    def get_variant_value(variant: str) -> Column:
        table_label, use_sold_value = (
            (STANDARD, True) if variant == SOLD_VALUE else (variant, False)
        )
        matches_variant = (col("reading") == table_label) & (
            (col("tipo_vlr") == SOLD) == use_sold_value
        )
        return F.max(when(matches_variant, col("realizado")))

    pivot_exprs = [
        coalesce(get_variant_value(name), get_variant_value(STANDARD)).alias(name)
        for name in VARIANTS
    ]
    return (
        union_with_label(kpi_tables, "reading").groupBy(*_KEY_COLUMNS).agg(*pivot_exprs)
    )


def _aggregate_reported_figures(tables: InputTables) -> DataFrame:
    if FIGURES in tables:
        figures = tables[FIGURES]
    else:
        figures = tables.spark.createDataFrame([], FIGURES.typed_cell_schema).limit(0)
    return figures.groupBy(*_KEY_COLUMNS).agg(
        total(to_decimal("realizado")).alias("reported")
    )


def compare_with_manufacturer_figures(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    tolerance_percent: float = 2,
) -> DataFrame:
    """Compare monthly KPIs with the manufacturer's figures and classify each difference.

    ``reported`` sums the rows of the optional ``manufacturer_figures`` table. Each KPI is
    recomputed under the rule variants, and ``best_reading`` names the closest one. ``verdict`` is
    ``no_figure``, ``not_computed``, ``agrees`` (the computed value is within tolerance of the
    reported figure), ``explained`` (the closest variant is within tolerance) or ``unexplained``.
    """
    programme = Programme.load(spark, source, rules, needs=DETAIL_INPUTS)
    reported_df = materialize(_aggregate_reported_figures(programme.tables))
    output_folder = resolve_output_folder(spark, output_dir)
    variants_df = publish_table(
        _compute_values_by_variant(programme), output_folder, "kpi_readings"
    )
    unmatched_df = join_on(reported_df, variants_df, _KEY_COLUMNS, "left_anti")
    combined_df = variants_df.join(reported_df, _KEY_COLUMNS, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )

    reported_value = col("reported")
    candidates_sql = ", ".join(
        f"struct(abs(reported - {name}) AS miss, {index} AS place, '{name}' AS name, {name} AS value)"
        for index, name in enumerate(VARIANTS)
    )
    closest_variant = when(
        (reported_value - col(STANDARD)).isNotNull(), expr(f"least({candidates_sql})")
    )

    def is_within_tolerance(value: Column) -> Column:
        return F.abs(reported_value - value) * 100 <= F.abs(reported_value) * Decimal(
            str(tolerance_percent)
        )

    verdict = (
        when(reported_value.isNull(), "no_figure")
        .when(col(STANDARD).isNull(), "not_computed")
        .when(is_within_tolerance(col(STANDARD)), "agrees")
        .when(is_within_tolerance(closest_variant["value"]), "explained")
        .otherwise("unexplained")
    )
    comparison_df = combined_df.select(
        *_KEY_COLUMNS,
        reported_value,
        col(STANDARD).alias("computed"),
        (reported_value - col(STANDARD)).cast(TOTAL_TYPE).alias("difference"),
        closest_variant["name"].alias("best_reading"),
        closest_variant["value"].alias("best_value"),
        verdict.alias("verdict"),
    )
    return publish_table(comparison_df, output_folder, "manufacturer_comparison")
