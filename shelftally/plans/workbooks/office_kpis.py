"""Build per-office dashboard tables directly from the raw workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftally.operators.ranking import number_rows
from shelftally.operators.unions import union_with_label
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.kpis.publishing import (
    OUTSIDE_CATALOG_TABLE,
    dashboard_order,
    dashboard_tables,
    sales_outside_catalog,
)
from shelftally.plans.workbooks.folders import (
    FOLDER_SCOPE,
    load_folder_tables,
    office_file_stem,
    report_rejected,
)
from shelftally.plans.workbooks.reading import SOURCE_ORDER, Workbooks
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import run_in_parallel, resolve_output_folder, stage, tasks_for
from shelftally.sinks.tables import write_table
from shelftally.sinks.workbooks import (
    ROWS_PER_WORKBOOK,
    Sheet,
    assign_shards,
    aggregate_sheet_totals,
    workbook_name,
    write_workbooks,
)
from shelftally.sources.schemas import STANDARD_LAYOUT, Layout
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files

_ALL_COLUMNS = (
    "folder table_name row_no cnpj chain_id tipo classificacao_pdv class_order kpi bu ano mes_num "
    "tipo_vlr valor meta_positivada positivado realizado"
).split()


def _build_sheet(
    name: str, numbered: DataFrame, offices: DataFrame, rows_per_workbook: int
) -> Sheet:
    """Build a table's sheet for the office workbooks. An office with no rows gets only the header."""
    file_name = workbook_name(office_file_stem("kpis"))
    rows = assign_shards(numbered, "place", rows_per_workbook)
    overflow_shards = rows.filter("row_no = 2 AND shard > 1").select("folder", "shard")
    files = overflow_shards.union(offices.select("folder", lit(1))).select(file_name)
    headers = {column: column for column in numbered.drop("folder", "place").columns}
    return Sheet(name, headers, rows.select("*", file_name), files)


def publish_office_kpi_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    rules: Rules = STANDARD_RULES,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Publish the three KPI tables for each office, and export them in dashboard sort order.

    Each valid folder is a separate programme with its own catalog, thresholds and month range.
    Returns all published rows, with ``row_no`` giving the export position within each office and
    table. If revenue does not reconcile across an office's tables, the run fails without modifying
    any output.
    """
    workbooks = Workbooks(workbook_files(spark, source), layout)
    folder = resolve_output_folder(spark, output_dir)
    programme = Programme(load_folder_tables(workbooks), rules, scope=FOLDER_SCOPE)
    tables = dashboard_tables(programme)

    def publish_kpi_table(name: str) -> DataFrame:
        numbered = number_rows(
            tables[name], dashboard_order(name), "place", FOLDER_SCOPE
        )
        write_table(numbered.drop("place"), folder, name, FOLDER_SCOPE)
        return numbered

    def publish_audit_tables() -> None:
        unmatched_sales = stage(
            sales_outside_catalog(programme).select("line_id.*", "*").drop("line_id")
        )
        # The join partitions lines by barcode. Repartition so that each task does not write a file
        # for every office.
        num_partitions = tasks_for(spark, unmatched_sales.count())
        by_office = unmatched_sales.repartitionByRange(
            num_partitions, *FOLDER_SCOPE, *SOURCE_ORDER
        )
        write_table(by_office, folder, OUTSIDE_CATALOG_TABLE, FOLDER_SCOPE)
        report_rejected(workbooks, folder)

    steps = [partial(publish_kpi_table, name) for name in tables]
    numbered = dict(zip(tables, run_in_parallel(spark, *steps, publish_audit_tables)))
    offices = workbooks.input_status.filter("folder_ok").select("folder").distinct()
    sheets = [
        _build_sheet(name, rows, offices, rows_per_workbook)
        for name, rows in numbered.items()
    ]
    manifest = aggregate_sheet_totals(
        write_workbooks(sheets, folder, "office_kpi_workbooks")
    )
    write_table(manifest, folder, "office_kpi_manifest")
    return (
        union_with_label(numbered, "table_name")
        .withColumnRenamed("place", "row_no")
        .select(*_ALL_COLUMNS)
    )
