"""Restate the KPIs to show the impact of resent exports and key repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from shelftally.functions.money import TOTAL_TYPE, total
from shelftally.operators.joins import Dimension
from shelftally.operators.unions import union_all
from shelftally.plans.kpis.dashboard import kpi_facts, build_kpi_table
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.kpis.publishing import dashboard_tables
from shelftally.plans.quality.keys import KEY_TABLES, find_key_repairs
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.plans.upkeep.resends import (
    accepted_resends,
    merge_lines,
    get_rejected_resends,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder, stage
from shelftally.sinks.tables import publish_table, publish_tables
from shelftally.sources.schemas import RESENDS
from shelftally.sources.tables import InputTables, Source

_STATES = ("exported", "merged", "repaired")


def _with_repaired_keys(lines: DataFrame, tables: InputTables) -> DataFrame:
    """Apply the available key repairs, preserving each input value in ``original_<key>``."""
    repairs = materialize(find_key_repairs(tables, lines))
    for key in KEY_TABLES:
        key_repairs = repairs.filter(col("key_kind") == key)
        lookup = Dimension(
            key_repairs.select(col("sales_key").alias(key), "matched_key"), [key]
        )
        lines = (
            lookup.attach(lines, "left", spread_by="source_id")
            .withColumns(
                {f"original_{key}": col(key), key: coalesce("matched_key", key)}
            )
            .drop("matched_key")
        )
    return lines


def _with_state_flags(repaired: DataFrame, replaced: DataFrame) -> DataFrame:
    """Return one row per version of each line, flagged with the states that version belongs to."""
    original_keys = {key: col(f"original_{key}") for key in KEY_TABLES}
    keys_unchanged = expr(
        " AND ".join(f"{key} <=> original_{key}" for key in KEY_TABLES)
    )
    before_repair = repaired.withColumn("intact", keys_unchanged).withColumns(
        original_keys
    )
    versions = [
        (before_repair, ("origin = 'original'", "true", "intact")),
        (repaired.filter(~keys_unchanged), ("false", "false", "true")),
        (replaced, ("true", "false", "false")),
    ]
    return union_all(
        lines.selectExpr(*replaced.columns, *flags).toDF(*replaced.columns, *_STATES)
        for lines, flags in versions
    )


def restate_kpis_after_corrections(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Apply resends and key repairs to the dashboard, and report the impact of each.

    Each KPI is computed over the same month range for three states of the sales data: as exported,
    after merging resends, and after also repairing keys. The dashboard tables are published from
    the repaired sales, which are written with each line's origin and original keys.
    """
    programme = Programme.load(spark, source, rules, needs=(*DETAIL_INPUTS, RESENDS))
    folder = resolve_output_folder(spark, output_dir)
    resends = programme.tables.raw(RESENDS)
    merged, replaced = merge_lines(programme.sales, accepted_resends(resends))
    repaired = _with_repaired_keys(merged, programme.tables)
    repaired = publish_table(repaired, folder, "repaired_sales")
    lines = _with_state_flags(
        repaired.withColumnRenamed("source_id", "line_id"), stage(replaced)
    )
    states = [when(col(state), struct(lit(state).alias("state"))) for state in _STATES]
    facts = kpi_facts(programme.applied_to(lines), by=["state"], memberships=states)
    tables = dashboard_tables(programme, facts.filter("state = 'repaired'"))
    publish_tables(
        {**tables, "unusable_resends": get_rejected_resends(resends)}, folder
    )

    state_totals = [
        total("realizado", col("state") == s).alias(f"realizado_{s}") for s in _STATES
    ]
    return (
        build_kpi_table(programme, facts, by=["state"])
        .groupBy("kpi", "bu", "ano", "mes_num", "tipo_vlr")
        .agg(*state_totals)
        .withColumn(
            "resend_effect",
            expr("realizado_merged - realizado_exported").cast(TOTAL_TYPE),
        )
        .withColumn(
            "repair_effect",
            expr("realizado_repaired - realizado_merged").cast(TOTAL_TYPE),
        )
    )
