"""All KPIs in a single long-format table, by BU or by store class."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    explode,
    expr,
    lit,
    when,
)

from shelftally.functions.money import (
    TOTAL_TYPE,
    VALUE_TYPES,
    coalesce_to_zero,
    unpivot_value_types,
    sum_units,
    sum_values,
)
from shelftally.functions.months import split_period
from shelftally.operators.joins import SALT
from shelftally.operators.unions import union_with_label
from shelftally.plans.kpis import assortment, coverage
from shelftally.plans.kpis.programme import Programme, in_segment, build_month_grid
from shelftally.plans.kpis.revenue import monthly_revenue, year_to_date
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import stage
from shelftally.sources.tables import Source

# KPI names used in the target sheet, and the value type of the two unit-based KPIs.
REVENUE = "FATURAMENTO"
REVENUE_YTD = "FATURAMENTO_YTD"
WEIGHTED_COVERAGE = "COBERTURA_PONDERADA"
NUMERIC_COVERAGE = "COBERTURA_NUMERICA"
WEIGHTED_ASSORTMENT = "SORTIMENTO_PONDERADO"
NUMERIC_ASSORTMENT = "SORTIMENTO_NUMERICO"
UNITS = "QUANTIDADE"

KPI_VALUE_TYPES = {
    REVENUE: VALUE_TYPES,
    REVENUE_YTD: VALUE_TYPES,
    WEIGHTED_COVERAGE: VALUE_TYPES,
    NUMERIC_COVERAGE: VALUE_TYPES,
    WEIGHTED_ASSORTMENT: (UNITS,),
    NUMERIC_ASSORTMENT: (UNITS,),
}

# Grains of the staged facts. Each line's values belong to exactly one of the first three.
_OTHER_VALUES = "other"
_WEIGHTED_VALUES = "weighted"
_NUMERIC_VALUES = "numeric"
_FOCUS_UNITS = "focus_units"
_LISTED_UNITS = "listed_units"
# Count-based KPI -> (input grain, count function, result column).
_COUNT_KPI_SPECS = {
    WEIGHTED_COVERAGE: (
        _WEIGHTED_VALUES,
        coverage.weighted_buyer_counts,
        "activated_chains",
    ),
    NUMERIC_COVERAGE: (
        _NUMERIC_VALUES,
        coverage.numeric_buyer_counts,
        "activated_bimester",
    ),
    WEIGHTED_ASSORTMENT: (
        _FOCUS_UNITS,
        assortment.weighted_item_counts,
        "activated_items",
    ),
    NUMERIC_ASSORTMENT: (
        _LISTED_UNITS,
        assortment.numeric_category_counts,
        "activated_categories",
    ),
}


def kpi_facts(
    programme: Programme,
    by: Sequence[str] = (),
    where: Column | None = None,
    memberships: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate sales in a single pass and stage the totals used to compute every KPI.

    The output is partitioned by ``grain`` so that each KPI reads only the partitions it needs:
    values per store and month for coverage, and units per store, month and item for assortment.
    Segments other than weighted and numeric contribute only to revenue.

    A line may belong to several groups. Each entry in ``memberships`` is then a struct of the
    ``by`` columns, or null. Lines are exploded by membership only after the shuffle.
    """
    rules = programme.rules
    is_weighted = in_segment(rules.weighted_segment)
    is_numeric = in_segment(rules.numeric_segment)
    value_grain = when(is_weighted, _WEIGHTED_VALUES).when(is_numeric, _NUMERIC_VALUES)
    unit_grain = when(is_weighted & col("focus_item").isNotNull(), _FOCUS_UNITS).when(
        is_numeric & col("numeric_category").isNotNull(), _LISTED_UNITS
    )
    predicate_by_column = {
        **dict.fromkeys(
            assortment.WEIGHTED_DETAIL_COLUMNS, f"grain = '{_FOCUS_UNITS}'"
        ),
        **dict.fromkeys(
            assortment.NUMERIC_DETAIL_COLUMNS, f"grain = '{_LISTED_UNITS}'"
        ),
    }
    detail_keys = [
        expr(f"IF({predicate}, {name}, NULL) AS {name}")
        for name, predicate in predicate_by_column.items()
    ]
    lines = programme.dealt_lines(
        *predicate_by_column, where=where, copies=len(memberships) or 1
    )
    if memberships:
        lines = lines.withColumn("_group", explode(array(*memberships))).dropna(
            subset="_group"
        )
        lines = lines.withColumns({name: col("_group")[name] for name in by})
    return stage(
        lines.withColumn(
            "grain", explode(array(value_grain.otherwise(_OTHER_VALUES), unit_grain))
        )
        .filter("grain IS NOT NULL")
        .groupBy("grain", *dict.fromkeys([*by, *programme.store_month]), *detail_keys)
        .agg(*sum_values(), sum_units().alias("quantidade"))
        .drop(SALT),
        partition_by=["grain"],
    )


def value_facts(facts: DataFrame) -> DataFrame:
    """Filter :func:`kpi_facts` output to the value grains, which include each line exactly once."""
    return facts.filter(
        col("grain").isin(_OTHER_VALUES, _WEIGHTED_VALUES, _NUMERIC_VALUES)
    )


def _compute_monthly_actuals(
    kpi: str, programme: Programme, facts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute one KPI's actuals for the months that have contributing facts."""
    if kpi == REVENUE:
        kpi_df = unpivot_value_types(monthly_revenue(value_facts(facts), *by))
        value_column = "valor"
    else:
        grain, count_fn, value_column = _COUNT_KPI_SPECS[kpi]
        kpi_df = count_fn(programme, facts.filter(col("grain") == grain), *by)
    if UNITS in KPI_VALUE_TYPES[kpi]:
        kpi_df = kpi_df.withColumn("tipo_vlr", lit(UNITS))
    actual = col(value_column).cast(TOTAL_TYPE).alias("actual")
    return kpi_df.select(*by, "bu", "period", "tipo_vlr", actual)


def build_kpi_table(
    programme: Programme,
    facts: DataFrame,
    by: Sequence[str] = (),
    kpis: Collection[str] = tuple(KPI_VALUE_TYPES),
    grid: DataFrame | None = None,
) -> DataFrame:
    """Build the table of actuals (``realizado``) per KPI and value type, filling gaps with 0.

    ``grid`` lists the ``by`` groups, BUs and periods to report. It defaults to the full range
    covered by the facts.
    """
    grid = (
        build_month_grid(facts, programme.rules, by, programme.scope)
        if grid is None
        else grid
    )
    by = (*programme.scope, *by)
    base_kpi_map = {kpi: REVENUE if kpi == REVENUE_YTD else kpi for kpi in kpis}
    required_kpis = dict.fromkeys(base_kpi_map.values())
    actuals_by_kpi = {
        kpi: _compute_monthly_actuals(kpi, programme, facts, by)
        for kpi in required_kpis
    }
    month_keys = [*by, "bu", "period"]
    reporting_grid = grid.select(*month_keys, lit(True).alias("reported"))
    combined_df = union_with_label(actuals_by_kpi, "monthly_kpi").unionByName(
        reporting_grid, allowMissingColumns=True
    )
    # Pivot to one column per KPI and value type so that each month is shuffled as a single row.
    pivot_exprs = []
    result_exprs = {}
    unpivot_structs = []
    for kpi, base_kpi in base_kpi_map.items():
        for value_type in KPI_VALUE_TYPES[kpi]:
            name = f"actual_{len(pivot_exprs)}"
            predicate = f"monthly_kpi = '{base_kpi}' AND tipo_vlr = '{value_type}'"
            pivot_exprs.append(expr(f"max(IF({predicate}, actual, NULL)) AS {name}"))
            is_ytd = kpi == REVENUE_YTD
            result_exprs[name] = (
                year_to_date(col(name), *by, "bu") if is_ytd else coalesce_to_zero(name)
            )
            unpivot_structs.append(
                f"struct('{kpi}' AS kpi, '{value_type}' AS tipo_vlr, {name} AS realizado)"
            )
    return (
        combined_df.groupBy(*month_keys)
        .agg(bool_or("reported").alias("reported"), *pivot_exprs)
        .filter("reported")
        .withColumns(result_exprs)
        .selectExpr(*month_keys, f"inline(array({', '.join(unpivot_structs)}))")
        .select(*by, "kpi", "bu", *split_period(), "tipo_vlr", "realizado")
    )


def build_class_table(programme: Programme, facts: DataFrame) -> DataFrame:
    """Run :func:`build_kpi_table` by store class and add the dashboard's ``class_order``."""
    store_classes = list(programme.rules.store_classes)
    store_class = col("classificacao_pdv")
    class_order = when(
        store_class.isin(store_classes), array_position(lit(store_classes), store_class)
    )
    kpi_df = build_kpi_table(programme, facts, by=["classificacao_pdv"])
    class_order = class_order.otherwise(len(store_classes) + 1).alias("class_order")
    remaining_columns = kpi_df.drop(*programme.scope, "classificacao_pdv").columns
    return kpi_df.select(*programme.scope, store_class, class_order, *remaining_columns)


def kpis_by_bu(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Produce the main KPI table: revenue, coverage and assortment for every BU and month."""
    programme = Programme.load(spark, source, rules, needs=DETAIL_INPUTS)
    return build_kpi_table(programme, kpi_facts(programme))


def kpis_by_store_class(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute all KPIs separately for each store class, with the dashboard's class order.

    A chain with stores in several classes is evaluated independently in each class, so the
    weighted KPIs may not sum to the BU-level totals.
    """
    programme = Programme.load(spark, source, rules, needs=DETAIL_INPUTS)
    return build_class_table(programme, kpi_facts(programme))
