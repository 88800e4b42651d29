"""Consolidate all offices' workbooks into one set of input tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from shelftally.operators.joins import Dimension
from shelftally.operators.ranking import number_rows
from shelftally.plans.kpis.dashboard import kpis_by_bu
from shelftally.plans.workbooks.folders import report_rejected
from shelftally.plans.workbooks.reading import (
    FILE_KEY,
    SOURCE_ORDER,
    Workbooks,
    extract_declared_cells,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import resolve_output_folder
from shelftally.sinks.tables import publish_tables
from shelftally.sources.schemas import STANDARD_LAYOUT, Layout
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files


def import_workbooks(
    spark: SparkSession, source: Source, folder: str, layout: Layout = STANDARD_LAYOUT
) -> dict[str, DataFrame]:
    """Union the valid folders' inputs into raw tables, so any job can use ``folder`` as a source.

    Row ids are ordered by office, file, sheet and row, so the first office takes precedence when
    records conflict.
    """
    files = workbook_files(spark, source)
    workbooks = Workbooks(files, layout)
    report_rejected(workbooks, folder)
    file_timestamps = Dimension(files.select(*FILE_KEY, "modified_at"), FILE_KEY)
    rows = file_timestamps.attach(
        workbooks.rows_of_sound_folders(), spread_by="row_index"
    )
    rows = number_rows(
        rows, ["input_name", "folder", *SOURCE_ORDER], "row_id"
    ).withColumns(
        {
            "line_id": col("row_id"),
            "source_file": concat_ws("/", *FILE_KEY),
            "received_at": col("modified_at"),
        }
    )
    tables = {
        f"{spec.table.name}.parquet": rows.filter(
            col("input_name") == spec.name
        ).select(*spec.table.provenance, *extract_declared_cells(spec))
        for spec in layout
    }
    published = publish_tables(tables, folder)
    return {name.removesuffix(".parquet"): table for name, table in published.items()}


def kpis_from_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Import the offices' raw workbooks as input tables, and compute consolidated KPIs by BU.

    The tables are written to ``<output_dir>/imported``, which any other job can use as its source.
    """
    tables = import_workbooks(
        spark, source, f"{resolve_output_folder(spark, output_dir)}/imported", layout
    )
    return kpis_by_bu(spark, tables, rules)
