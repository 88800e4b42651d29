"""Incrementally ingest sales workbooks as the offices deliver them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelftally.functions.money import VALUE_COLUMNS, sum_values, with_decimal_values
from shelftally.plans.workbooks.reading import (
    FILE_KEY,
    OK,
    Workbooks,
    only,
    parse_cells,
)
from shelftally.plans.workbooks.selection import find_matching_files
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.versioned import AppendTable
from shelftally.sources.schemas import SALES, STANDARD_LAYOUT, WORKBOOK_FILES, Layout
from shelftally.sources.tables import InputTables
from shelftally.sources.workbooks import normalize_embedded_files, scan_folders
from shelftally.streaming.runner import (
    run_available_now,
    build_batch_writer,
    read_stream,
)

_FILE_SCHEMA = "folder string, file_name string"
_LINE_SCHEMA = (
    f"{_FILE_SCHEMA}, sheet_index bigint, row_index bigint, {SALES.typed_cell_schema}"
)
_ERROR_SCHEMA = f"{_FILE_SCHEMA}, status string, error string"
_LEDGER_SCHEMA = (
    f"{_FILE_SCHEMA}, status string, data_rows bigint, "
    "venda decimal(28,2), faturamento decimal(28,2)"
)


def stream_workbook_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load every sales workbook exactly once and return the load ledger.

    Typed lines from valid workbooks are appended to a table; invalid workbooks are quarantined.
    The ledger records each file's status and the control totals of its stored lines. Files
    redelivered under the same name are skipped.
    """
    folder = resolve_output_folder(spark, output_dir)
    sales_spec = only(layout, "sales")
    ledger = AppendTable(spark, f"{folder}/load_ledger", _LEDGER_SCHEMA)
    options = {"max_changes": None, "confirmed_by": ledger}
    lines_table = AppendTable(
        spark, f"{folder}/workbook_sales", _LINE_SCHEMA, **options
    )
    quarantine = AppendTable(
        spark, f"{folder}/quarantined_workbooks", _ERROR_SCHEMA, **options
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = ledger.unseen(
            batch_df, *FILE_KEY, as_of=batch_id - 1
        ).dropDuplicates(FILE_KEY)
        workbooks = Workbooks(
            new_files_df,
            (sales_spec,),
            chosen=new_files_df.select(*FILE_KEY, "input_name"),
        )
        status_df = materialize(workbooks.file_status)
        is_valid = col("status") == OK
        rows_df = workbooks.data_rows(status_df.filter(is_valid).select(*FILE_KEY))
        control_totals_df = (
            with_decimal_values(
                lines_table.append(batch_id, parse_cells(rows_df, sales_spec))
            )
            .groupBy(*FILE_KEY)
            .agg(count("*").alias("data_rows"), *sum_values())
        )
        quarantine.append(batch_id, status_df.filter(~is_valid))
        entries_df = status_df.join(control_totals_df, FILE_KEY, "left").fillna(
            0, ["data_rows", *VALUE_COLUMNS]
        )
        ledger.append(batch_id, entries_df)

    if WORKBOOK_FILES in InputTables(spark, input_dir):
        files_df = normalize_embedded_files(
            read_stream(spark, input_dir, WORKBOOK_FILES, files_per_batch)
        )
        run_available_now(
            folder,
            workbook_sales=build_batch_writer(
                find_matching_files(files_df, (sales_spec,)), load_batch
            ),
        )
        return ledger.read()

    # Spark's file source skips empty files and some file names, so track progress in the ledger.
    listing_df = find_matching_files(scan_folders(spark, input_dir), (sales_spec,))
    while not (pending_df := ledger.unseen(listing_df, *FILE_KEY)).isEmpty():
        if files_per_batch:
            pending_df = pending_df.orderBy("modified_at", *FILE_KEY).limit(
                files_per_batch
            )
        load_batch(materialize(pending_df), ledger.next_version())
    return ledger.read()
