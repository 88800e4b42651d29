"""Incrementally update the published tables by reprocessing only folders whose inputs changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    lit,
    trunc,
    when,
    zeroifnull,
)

from shelftally.functions.money import to_decimal, coalesce_to_zero, total
from shelftally.operators.joins import mark_members
from shelftally.plans.reconciliation.detail import (
    DETAIL_HEADERS,
    DETAIL_SCHEMA,
    DETAIL_TABLE,
    TARGET_HEADERS,
    TARGET_TABLE,
    build_numbered_detail,
    rename_to_headers,
)
from shelftally.plans.workbooks.folders import FOLDER_SCOPE, load_folder_tables
from shelftally.plans.workbooks.reading import FILE_KEY, Workbooks
from shelftally.plans.workbooks.selection import select_files
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import replace_partitions
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import STANDARD_LAYOUT, TARGETS, Layout
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files

_USED_FILE_COLUMNS = ["folder", "input_name", "file_name", "modified_at"]
_STEP_SCHEMA = "folder string, step bigint"
_LEDGER_SCHEMA = (
    "folder string, input_name string, file_name string, modified_at timestamp_ntz, "
    "status string, folder_ok boolean"
)


class FolderPublisher:
    """Maintain the detail and target tables of all offices, with a ledger of their source files.

    The ledger is written after both tables and acts as their commit marker, so a run that fails
    midway publishes nothing and the next run retries the same folders. Only committed folders are
    copied to the unversioned tables that the dashboard reads; an interrupted copy is retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = STANDARD_LAYOUT
    ) -> None:
        self.folder = folder
        self.layout = layout
        self.ledger = KeyedTable(
            spark, f"{folder}/folder_ledger", _LEDGER_SCHEMA, FOLDER_SCOPE
        )
        self.redone = AppendTable(
            spark, f"{folder}/redone_folders", _STEP_SCHEMA, confirmed_by=self.ledger
        )
        self.copied = AppendTable(spark, f"{folder}/published_folders", _STEP_SCHEMA)
        self.detail, self.targets = (
            KeyedTable(
                spark,
                f"{folder}/current_{name}",
                f"folder string, {schema}",
                FOLDER_SCOPE,
                confirmed_by=self.ledger,
            )
            for name, schema in (
                (DETAIL_TABLE, DETAIL_SCHEMA),
                (TARGET_TABLE, f"id bigint, {TARGETS.typed_cell_schema}"),
            )
        )

    def publish_changes(self, files: DataFrame) -> DataFrame:
        """Sync the tables with ``files`` and return each ``folder`` that was reprocessed.

        A folder is reprocessed if it was added or removed, or if a selected file's name or
        modification time changed. Change detection uses only the file listing, so files in
        unchanged folders are not decoded.
        """
        changed = self._redo_changed(files)
        pending = materialize(self.copied.unseen(self.redone.read(), "folder", "step"))
        if not pending.isEmpty():
            folders = pending.select("folder")
            for table, name, headers in (
                (self.detail, DETAIL_TABLE, DETAIL_HEADERS),
                (self.targets, TARGET_TABLE, TARGET_HEADERS),
            ):
                rows = table.look_up(folders).sortWithinPartitions("folder", "id")
                rows = rename_to_headers(rows, headers, FOLDER_SCOPE)
                replace_partitions(rows, self.folder, name, folders)
            self.copied.append(self.copied.next_version(), pending)
        return changed

    def _redo_changed(self, files: DataFrame) -> DataFrame:
        current = materialize(self._used_files(files))
        previous = self.ledger.read().select(*_USED_FILE_COLUMNS)
        file_diff = (
            current.unionByName(previous)
            .groupBy(*_USED_FILE_COLUMNS)
            .count()
            .filter("count = 1")
        )
        changed = materialize(file_diff.select("folder").distinct())
        if changed.isEmpty():
            return changed

        current = current.join(changed, "folder", "left_semi")
        selected = current.filter("file_name IS NOT NULL").drop("modified_at")
        workbooks = Workbooks(
            files.join(changed, "folder", "left_semi"), self.layout, selected
        )
        tables = load_folder_tables(workbooks)
        ledger_entries = current.join(workbooks.input_status, ["folder", "input_name"])
        version = self.ledger.next_version()
        self.detail.replace(
            version, build_numbered_detail(tables, FOLDER_SCOPE), cleared=changed
        )
        targets = tables[TARGETS].withColumn("id", col("row_id.row_index"))
        self.targets.replace(version, targets, cleared=changed)
        self.redone.append(version, changed.withColumn("step", lit(version)))
        self.ledger.replace(version, ledger_entries, cleared=changed)
        return changed

    def _used_files(self, files: DataFrame) -> DataFrame:
        """Return the selected files per folder and input, with a null file for missing inputs."""
        input_names = explode(lit([spec.name for spec in self.layout])).alias(
            "input_name"
        )
        selected = select_files(files, self.layout).join(
            files.select(*FILE_KEY, "modified_at"), FILE_KEY
        )
        expected_inputs = (
            files.select("folder").distinct().select("folder", input_names)
        )
        return expected_inputs.join(selected, ["folder", "input_name"], "left").select(
            *_USED_FILE_COLUMNS
        )

    def summary(self) -> DataFrame:
        """Return each folder's ``status`` and control totals from the stored tables."""
        status = when(bool_and("folder_ok"), "published").otherwise("rejected")
        detail = (
            self.detail.read()
            .groupBy("folder")
            .agg(
                count("*").alias("detail_rows"),
                total(to_decimal("faturamento")).alias("faturamento"),
            )
        )
        targets = (
            self.targets.read().groupBy("folder").agg(count("*").alias("target_rows"))
        )
        return (
            self.ledger.read()
            .groupBy("folder")
            .agg(status.alias("status"))
            .join(detail, "folder", "left")
            .join(targets, "folder", "left")
            .select(
                "folder",
                "status",
                zeroifnull("detail_rows").alias("detail_rows"),
                zeroifnull("target_rows").alias("target_rows"),
                coalesce_to_zero("faturamento").alias("faturamento"),
            )
        )


def update_changed_folders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Reprocess only the folders that changed since the last run that wrote to ``output_dir``.

    Use this job for scheduled runs. Returns each folder's ``run_action``, status and control totals.
    """
    publisher = FolderPublisher(spark, resolve_output_folder(spark, output_dir), layout)
    reprocessed = publisher.publish_changes(workbook_files(spark, source))
    summary = publisher.summary()
    action = when(col("redone") == 1, "redone").otherwise("kept")
    return mark_members(summary, reprocessed, "redone").select(
        "folder", action.alias("run_action"), *summary.columns[1:]
    )


def rerun_changed_folders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Publish a baseline as of the previous month end, then reprocess the folders changed since.

    The most recently modified file determines the current month. The incremental run relies only
    on the state stored by the baseline run, so ``run_action`` shows which offices sent new inputs
    this month. If ``output_dir`` already contains a run, that run is used as the baseline.
    """
    folder = resolve_output_folder(spark, output_dir)
    publisher = FolderPublisher(spark, folder, layout)
    if publisher.ledger.latest_version() is None:
        files = workbook_files(spark, source)
        modified_date = col("modified_at").cast("date")
        month_start = files.agg(trunc(F.max(modified_date), "month")).collect()[0][0]
        publisher.publish_changes(files.filter(modified_date < lit(month_start)))
    return update_changed_folders(spark, source, folder, layout)
