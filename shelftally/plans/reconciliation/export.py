"""Export the detail and targets as workbooks, sharded to stay small enough to open."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_max, array_min, col, lit, when

from shelftally.functions.money import TOTAL_TYPE, to_decimal, coalesce_to_zero, total
from shelftally.operators.ranking import number_rows
from shelftally.plans.reconciliation.detail import (
    DETAIL_COLUMNS,
    DETAIL_HEADERS,
    DETAIL_TABLE,
    TARGET_HEADERS,
    TARGET_TABLE,
    load_detail_inputs,
    build_numbered_detail,
)
from shelftally.session import resolve_output_folder, stage
from shelftally.sinks.tables import publish_table
from shelftally.sinks.workbooks import (
    MAX_DATA_ROWS,
    ROWS_PER_WORKBOOK,
    Sheet,
    assign_shards,
    aggregate_sheet_totals,
    workbook_name,
    write_workbooks,
)
from shelftally.sources.schemas import TARGETS
from shelftally.sources.tables import Source

MANIFEST_TABLE = "workbook_manifest"


def export_sheets(sheets: Sequence[Sheet], folder: str, export: str) -> DataFrame:
    """Write detail and target sheets, and return their control totals read back from the files."""
    control_column_indices = [
        DETAIL_COLUMNS.index(name) for name in ("id", "faturamento")
    ]
    ids = col("numbers")[0].cast("array<bigint>")
    amounts = col("numbers")[1]
    invoiced_amount = aggregate(
        amounts,
        lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: coalesce_to_zero(acc + to_decimal(amount)),
    )
    is_detail = col("sheet_name") == DETAIL_TABLE
    return aggregate_sheet_totals(
        write_workbooks(sheets, folder, export, control_column_indices),
        when(is_detail, F.min(array_min(ids))).alias("first_id"),
        when(is_detail, F.max(array_max(ids))).alias("last_id"),
        when(is_detail, total(invoiced_amount)).alias("faturamento"),
    )


def export_detail_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export the detail, in id order, and the targets as workbooks; return their manifest.

    The manifest is written last and contains each sheet's control totals, read back from the files.
    A rerun overwrites every workbook; workbooks that are no longer needed are left empty.
    """
    tables = load_detail_inputs(spark, source, TARGETS)
    folder = resolve_output_folder(spark, output_dir)

    # Stage the detail so that building the file list does not recompute the joins and row numbers.
    detail = assign_shards(
        stage(build_numbered_detail(tables)), "id", rows_per_workbook
    )
    detail = detail.select("*", workbook_name(lit("detalhe")))
    targets = assign_shards(
        number_rows(tables[TARGETS], ["row_id"], "place"), "place", MAX_DATA_ROWS
    )
    sheets = [
        Sheet(DETAIL_TABLE, DETAIL_HEADERS, detail, files=detail.filter("row_no = 2")),
        Sheet.of_shards(TARGET_TABLE, TARGET_HEADERS, targets, "metas"),
    ]
    return publish_table(
        export_sheets(sheets, folder, "detail_workbooks"), folder, MANIFEST_TABLE
    )
