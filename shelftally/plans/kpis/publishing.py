"""Publish the three dashboard tables and export them as workbooks for manual review."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from shelftally.functions.money import total
from shelftally.operators.ranking import sort_in_balanced_partitions
from shelftally.operators.unions import union_with_label
from shelftally.plans.kpis.consolidation import build_consolidated_base
from shelftally.plans.kpis.dashboard import (
    REVENUE,
    build_class_table,
    kpi_facts,
    build_kpi_table,
    value_facts,
)
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    stage,
)
from shelftally.sinks.tables import publish_table, publish_tables
from shelftally.sinks.workbooks import ROWS_PER_WORKBOOK, export_tables
from shelftally.sources.tables import Source

# The names of the three tables that the dashboard reads.
BASE_TABLE = "base_df_geral"
CLASS_TABLE = "dataframe_kip_final"
BU_TABLE = "principal_kpi"

OUTSIDE_CATALOG_TABLE = "sales_outside_catalog"


class ControlTotalError(RuntimeError):
    """Raised when revenue control totals differ between the dashboard tables."""


def dashboard_order(name: str) -> list[Column]:
    """Return the sort order that the dashboard uses for the named table."""
    leading_keys = {
        BASE_TABLE: ["cnpj"],
        CLASS_TABLE: ["class_order", "classificacao_pdv", "kpi"],
        BU_TABLE: ["kpi"],
    }
    return [
        asc_nulls_last(key)
        for key in (*leading_keys[name], "bu", "ano", "mes_num", "tipo_vlr")
    ]


def dashboard_tables(
    programme: Programme, facts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the consolidated base and the KPIs by store class and by BU in one scan of the sales.

    The tables are staged and validated here, so nothing is published if revenue totals differ.
    """
    facts = kpi_facts(programme) if facts is None else facts
    tables = {
        BASE_TABLE: build_consolidated_base(programme, value_facts(facts)),
        CLASS_TABLE: build_class_table(programme, facts),
        BU_TABLE: build_kpi_table(programme, facts),
    }
    staging_jobs = [partial(stage, table) for table in tables.values()]
    staged = dict(zip(tables, run_in_parallel(programme.spark, *staging_jobs)))
    validate_revenue_totals(
        compute_control_totals(staged, programme.scope), programme.scope
    )
    return staged


def sales_outside_catalog(programme: Programme) -> DataFrame:
    """Return the sales lines whose barcode is not in the catalog."""
    return programme.products.attach(programme.sales, "left_anti", spread_by="line_id")


def compute_control_totals(
    tables: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each dashboard table's row count and total by KPI, value type and year."""
    base = tables[BASE_TABLE].withColumns(
        {"kpi": lit("VALOR"), "realizado": col("valor")}
    )
    aligned = {
        BASE_TABLE: base,
        CLASS_TABLE: tables[CLASS_TABLE],
        BU_TABLE: tables[BU_TABLE],
    }
    return (
        union_with_label(aligned, "table_name")
        .groupBy(*scope, "table_name", "kpi", "tipo_vlr", "ano")
        .agg(count("*").alias("row_count"), total("realizado").alias("total"))
    )


def validate_revenue_totals(totals: DataFrame, scope: Sequence[str] = ()) -> None:
    """Raise if revenue differs between the three tables for any value type and year."""
    revenue_sums = [
        total("total", where=col("table_name") == name).alias(name)
        for name in (BASE_TABLE, CLASS_TABLE, BU_TABLE)
    ]
    mismatch = (
        totals.filter(col("kpi").isin("VALOR", REVENUE))
        .groupBy(*scope, "tipo_vlr", "ano")
        .agg(*revenue_sums)
        .filter(f"{BASE_TABLE} != {CLASS_TABLE} OR {BASE_TABLE} != {BU_TABLE}")
        .first()
    )
    if mismatch:
        raise ControlTotalError(
            f"The KPI tables disagree on revenue: {mismatch.asDict()}"
        )


def publish_kpi_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the dashboard tables and return control totals computed from the written data.

    Writes the consolidated base, the KPIs by store class and by BU, and the sales outside the
    catalog. If revenue differs between the first three, the run fails and changes nothing.
    """
    programme = Programme.load(spark, source, rules, needs=DETAIL_INPUTS)
    tables = {
        **dashboard_tables(programme),
        OUTSIDE_CATALOG_TABLE: sales_outside_catalog(programme),
    }
    published = publish_tables(
        tables, resolve_output_folder(spark, output_dir), file_format
    )
    return materialize(compute_control_totals(published))


def export_kpi_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export the three dashboard tables as worksheets for manual review of the KPIs.

    Each sheet uses the dashboard's sort order. Returns a manifest built by reading each sheet back.
    """
    tables = dashboard_tables(Programme.load(spark, source, rules, needs=DETAIL_INPUTS))
    folder = resolve_output_folder(spark, output_dir)
    sorted_tables = {
        name: sort_in_balanced_partitions(tables[name], dashboard_order(name))
        for name in tables
    }
    manifest = export_tables(sorted_tables, folder, "kpis", rows_per_workbook)
    return publish_table(manifest, folder, "kpi_workbook_manifest")
