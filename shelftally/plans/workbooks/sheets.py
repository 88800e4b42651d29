"""Read any sheet of the offices' workbooks as a table, without declaring it as an input first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, struct

from shelftally.functions.headers import normalized_name
from shelftally.plans.workbooks.reading import OK, ORIGIN_COLUMNS, Workbooks
from shelftally.sources.schemas import TableSpec, WorkbookInput
from shelftally.sources.tables import MissingInputError, Source
from shelftally.sources.workbooks import workbook_files

MAX_COLUMNS = 16_384


def read_sheets(
    spark: SparkSession,
    source: Source,
    prefix: str,
    sheet: str | None = None,
    headers: Sequence[str] | None = None,
    header_row: int = 0,
    all_files: bool = False,
    skip_faulty: bool = False,
) -> DataFrame:
    """Union the matching sheets of all offices, as string columns named by normalized header.

    The ``_origin`` struct holds each row's folder, file, sheet and position. An office without a
    matching workbook contributes no rows.

    Args:
        prefix: file name prefix of the workbooks to read.
        sheet: the sheet to read; defaults to all sheets, aligned by header.
        headers: the columns to select; defaults to every header found, from left to right.
        header_row: zero-based index of the header row; the rows above it are dropped.
        all_files: read every matching workbook, not only the one per office whose name sorts last.
        skip_faulty: skip an office whose workbook is unreadable or is missing the sheet or a
            header, instead of raising :class:`MissingInputError`.
    """
    untyped_table = TableSpec(prefix, provenance={}, cells={})
    required_headers = tuple(headers or ())
    spec = WorkbookInput(
        "sheets", untyped_table, prefix, sheet, header_row, required_headers, all_files
    )
    workbooks = Workbooks(workbook_files(spark, source), (spec,))
    failures = workbooks.input_status.filter(~col("status").isin(OK, "no_file"))
    if not skip_faulty and (failure := failures.orderBy("folder").first()):
        raise MissingInputError(
            f"Cannot read {prefix}* in folder {failure.folder}: {failure.status}"
        )

    column_names = (
        [normalized_name(header) for header in headers]
        if headers
        else _collect_headers(workbooks)
    )
    rows = workbooks.rows_of_sound_inputs(lit(column_names).cast("array<string>"))
    columns = [
        get("values", index).alias(name) for index, name in enumerate(column_names)
    ]
    return rows.select(struct(*ORIGIN_COLUMNS).alias("_origin"), *columns)


def _collect_headers(workbooks: Workbooks) -> list[str]:
    valid_folders = workbooks.input_status.filter("folder_ok")
    distinct_headers = (
        workbooks.header_rows.join(valid_folders, "folder", "left_semi")
        .select(posexplode("headers").alias("position", "header"))
        .groupBy("header")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "header")
        .take(MAX_COLUMNS + 1)
    )
    if len(distinct_headers) > MAX_COLUMNS:
        raise ValueError(
            "The sheets have more distinct headers than a sheet has columns"
        )
    return [row.header for row in distinct_headers]
