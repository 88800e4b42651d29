"""Run the end-to-end reconciliation for all offices, from raw workbooks to published tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
)

from shelftally.operators.ranking import number_rows
from shelftally.plans.reconciliation.detail import (
    DETAIL_HEADERS,
    DETAIL_TABLE,
    TARGET_HEADERS,
    TARGET_TABLE,
    build_numbered_detail,
    rename_to_headers,
)
from shelftally.plans.reconciliation.export import MANIFEST_TABLE, export_sheets
from shelftally.plans.workbooks.reading import OK, SOURCE_ORDER, Workbooks, parse_cells
from shelftally.session import run_in_parallel, resolve_output_folder, stage
from shelftally.sinks.tables import publish_table, write_table
from shelftally.sinks.workbooks import (
    ROWS_PER_WORKBOOK,
    Sheet,
    assign_shards,
    workbook_name,
)
from shelftally.sources.schemas import (
    SALES,
    STANDARD_LAYOUT,
    TARGETS,
    Layout,
    TableSpec,
)
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files

log = logging.getLogger(__name__)

FOLDER_SCOPE = ("folder",)
REJECTED_TABLE = "rejected_folders"


def load_folder_tables(workbooks: Workbooks) -> dict[TableSpec, DataFrame]:
    """Load the typed inputs of all valid folders, using (file, sheet, row) as the row id."""
    rows = stage(workbooks.rows_of_sound_folders(), partition_by=["input_name"])
    source_position = struct(*SOURCE_ORDER)
    return {
        spec.table: parse_cells(rows, spec)
        .withColumn("line_id" if spec.table is SALES else "row_id", source_position)
        .drop(*SOURCE_ORDER, "sheet_name")
        for spec in workbooks.layout
    }


def report_rejected(workbooks: Workbooks, folder: str) -> None:
    """Publish the invalid inputs of rejected folders, and log a warning if there are any."""
    invalid_inputs = workbooks.input_status.filter(col("status") != OK)
    report = publish_table(
        invalid_inputs.select("folder", "input_name", "status"), folder, REJECTED_TABLE
    )
    if rejected_count := report.select("folder").distinct().count():
        log.warning(
            "%d folders were rejected; see %s/%s",
            rejected_count,
            folder,
            REJECTED_TABLE,
        )


def reconcile_workbook_folders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Reconcile every office's workbooks, and publish the detail and target tables.

    Folders are processed independently within a single query plan. Each gets ids starting at 1 and
    its own partition in both tables. A folder with an invalid input is reported and skipped.
    """
    workbooks = Workbooks(workbook_files(spark, source), layout)
    folder = resolve_output_folder(spark, output_dir)
    tables = load_folder_tables(workbooks)

    def publish_detail() -> DataFrame:
        detail = build_numbered_detail(tables, FOLDER_SCOPE)
        table = rename_to_headers(detail, DETAIL_HEADERS, FOLDER_SCOPE)
        return publish_table(table, folder, DETAIL_TABLE, FOLDER_SCOPE).toDF(
            *detail.columns
        )

    def publish_rejections_and_targets() -> None:
        report_rejected(workbooks, folder)
        targets = tables[TARGETS].sortWithinPartitions("folder", "row_id")
        table = rename_to_headers(targets, TARGET_HEADERS, FOLDER_SCOPE)
        write_table(table, folder, TARGET_TABLE, FOLDER_SCOPE)

    published, _ = run_in_parallel(
        spark, publish_detail, publish_rejections_and_targets
    )
    # Spark reads an empty-string partition value back as null.
    return published.fillna("", ["folder"])


def office_file_stem(prefix: str) -> Column:
    """Build a unique, filesystem-safe file name stem for each folder."""
    slug = substring(regexp_replace("folder", "[^A-Za-z0-9]+", "_"), 1, 80)
    digest = substring(sha2("folder", 256), 1, 16)
    return concat_ws("-", lit(prefix), slug, digest)


def export_folder_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export each office's results as a workbook with a detail sheet and a target sheet.

    Large outputs are sharded across multiple workbooks. Returns the manifest, which holds each
    sheet's control totals as read back from the written files.
    """
    workbooks = Workbooks(workbook_files(spark, source), layout)
    folder = resolve_output_folder(spark, output_dir)
    tables = load_folder_tables(workbooks)
    report_rejected(workbooks, folder)

    file_name = workbook_name(office_file_stem("detalhe"))
    detail = assign_shards(
        build_numbered_detail(tables, FOLDER_SCOPE), "id", rows_per_workbook
    )
    targets = number_rows(tables[TARGETS], ["row_id"], "place", FOLDER_SCOPE)
    targets = assign_shards(targets, "place", rows_per_workbook)
    first_shards = workbooks.input_status.filter("folder_ok").select(
        "folder", lit(1).alias("shard")
    )
    detail_files, target_files = (
        rows.select("folder", "shard")
        .union(first_shards)
        .distinct()
        .select("folder", file_name)
        for rows in (detail, targets)
    )
    sheets = [
        Sheet(
            DETAIL_TABLE, DETAIL_HEADERS, detail.select("*", file_name), detail_files
        ),
        Sheet(
            TARGET_TABLE, TARGET_HEADERS, targets.select("*", file_name), target_files
        ),
    ]
    totals = export_sheets(sheets, folder, "office_workbooks")
    folder_files = (
        detail_files.union(target_files)
        .distinct()
        .withColumnRenamed("file_name", "name")
    )
    manifest = folder_files.join(
        totals, col("name") == substring_index("file_name", "/", -1)
    )
    return publish_table(manifest.drop("name"), folder, MANIFEST_TABLE)
