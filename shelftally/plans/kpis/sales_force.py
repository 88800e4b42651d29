"""Revenue and KPIs at each level of the sales force hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    nullif,
    regexp_extract,
    sequence,
    struct,
    when,
)

from shelftally.functions.money import unpivot_value_types, sum_values
from shelftally.functions.months import split_period
from shelftally.plans.kpis.dashboard import kpi_facts, build_kpi_table
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.sources.schemas import SALES
from shelftally.sources.tables import Source

BRANCH = "branch"
# Maps each standard level to its sales column. Any other level is treated as a column name.
LEVEL_COLUMNS = {"seller": "codigo_rca", "supervisor": "codigo_supervisor"}


def _get_level_column(level: str) -> str:
    return LEVEL_COLUMNS.get(level, level)


def _extract_branch() -> Column:
    """Extract the first run of digits from the source file name, or null if there is none."""
    return nullif(regexp_extract("source_file", "[0-9]+", 0), lit(""))


def _get_sales_with_levels(programme: Programme, levels: Sequence[str]) -> DataFrame:
    """Return the typed sales with a column for each hierarchy level."""
    if not levels or len(set(levels)) < len(levels):
        raise ValueError("Name at least one level, and each only once")
    spec = SALES.with_text_cells(
        _get_level_column(level) for level in levels if level != BRANCH
    )
    return programme.tables[spec].withColumn(BRANCH, _extract_branch())


def sales_force_breakdown(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    levels: Sequence[str] = ("supervisor", "seller"),
) -> DataFrame:
    """Roll up revenue and distinct buyers by supervisor and seller, with subtotals.

    ``levels`` is ordered top-down and may include ``branch`` or any other sales column.
    ``level_name`` distinguishes subtotal rows from groups whose code is null at that level.
    """
    programme = Programme.load(spark, source, rules)
    bu_month_keys = ["bu", "period"]
    level_cols = [_get_level_column(level) for level in levels]
    depth = col("_depth")
    level = get(lit(["total", *levels]), depth).alias("level_name")
    # Alias the level columns, which may collide with a store_month key such as the buyer.
    aliases = {f"_code_{i}": name for i, name in enumerate(level_cols)}
    rollup_keys = [
        when(depth > n, col(alias)).alias(alias) for n, alias in enumerate(aliases)
    ]
    # Roll up manually: grouping sets would reshuffle each buyer's already co-located rows.
    rollup = (
        programme.applied_to(_get_sales_with_levels(programme, levels))
        .dealt_lines()
        .groupBy(
            *programme.store_month,
            *[col(name).alias(alias) for alias, name in aliases.items()],
        )
        .agg(*sum_values())
        .withColumn("_depth", explode(sequence(lit(0), lit(len(level_cols)))))
        .groupBy(*programme.store_month, depth, *rollup_keys)
        .agg(*sum_values())
        .groupBy(*bu_month_keys, depth, *aliases)
        .agg(*sum_values(), count("*").alias("buyer_count"))
        .withColumnsRenamed(aliases)
    )
    return unpivot_value_types(rollup).select(
        level, "bu", *split_period(), "tipo_vlr", *level_cols, "valor", "buyer_count"
    )


def kpis_by_sales_force(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    levels: Sequence[str] = ("seller", "supervisor", BRANCH),
) -> DataFrame:
    """Recompute all KPIs per seller, supervisor and branch, using only their own sales lines.

    A level may also be any other sales column, such as a coordinator. A buyer served by several
    members is evaluated separately for each, so only revenue is additive. Lines with a null member
    code form their own group, and zero values are omitted.
    """
    programme = Programme.load(spark, source, rules, needs=DETAIL_INPUTS)
    member_keys = ["level_name", "member_code"]
    codes_by_level = {
        level: col(_get_level_column(level)).cast("string") for level in levels
    }
    memberships = [
        struct(lit(level).alias("level_name"), code.alias("member_code"))
        for level, code in codes_by_level.items()
    ]
    programme_with_levels = programme.applied_to(
        _get_sales_with_levels(programme, levels)
    )
    facts = kpi_facts(programme_with_levels, by=member_keys, memberships=memberships)
    return build_kpi_table(programme, facts, by=member_keys).filter("realizado != 0")
