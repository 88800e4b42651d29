"""Inspect the contents of each office's workbooks and report validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, size

from shelftally.functions.headers import normalized_header
from shelftally.operators.joins import Dimension
from shelftally.plans.workbooks.reading import FILE_KEY, Workbooks
from shelftally.session import resolve_output_folder, stage
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import STANDARD_LAYOUT, Layout
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import (
    EXTENSION,
    FILE_CONTENT_COLUMNS,
    decode_rows,
    workbook_files,
)


def decode_workbook_cells(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all non-empty workbook cells as raw text, and quarantine unreadable files."""
    files = workbook_files(spark, source).filter(col("file_name").endswith(EXTENSION))
    rows = stage(decode_rows(files.select(*FILE_KEY, *FILE_CONTENT_COLUMNS)))
    folder = resolve_output_folder(spark, output_dir)
    errors = (
        rows.filter("error IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(F.max("error").alias("error"))
    )
    unreadable_files = Dimension(
        publish_table(errors, folder, "unreadable_workbooks"), FILE_KEY
    )
    cells = (
        unreadable_files.attach(rows, "left_anti", spread_by="row_index")
        .select(
            *FILE_KEY,
            "sheet_index",
            "sheet_name",
            "row_index",
            explode("cells").alias("column_index", "cell_text"),
        )
        .withColumn("column_index", col("column_index").cast("bigint"))
    )
    return publish_table(cells, folder, "workbook_cells")


def normalize_headers(
    spark: SparkSession, source: Source, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Normalize each header cell and flag whether it is declared and whether it is duplicated."""
    workbooks = Workbooks(workbook_files(spark, source), layout, headers_only=True)
    header = col("header")
    return (
        workbooks.header_rows.select(
            "*", explode("cells").alias("column_index", "raw_header")
        )
        .withColumn("header", normalized_header(col("raw_header")))
        .select(
            *FILE_KEY,
            "sheet_name",
            col("column_index").cast("bigint"),
            "input_name",
            "raw_header",
            "header",
            array_contains(workbooks.declared, header).alias("declared"),
            (size(F.filter("headers", lambda other: other == header)) > 1).alias(
                "collides"
            ),
        )
    )


def validate_workbook_folders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Report which inputs in each folder are missing, unreadable or have an invalid layout.

    ``status`` is the most severe result among the input's selected files: ``no_file``,
    ``unreadable``, ``no_sheet``, ``header_twice``, ``no_header`` or ``ok``. A corrupt file never
    fails the job.
    """
    workbooks = Workbooks(workbook_files(spark, source), layout, headers_only=True)
    report = workbooks.input_status.drop("file_count")
    return publish_table(
        report, resolve_output_folder(spark, output_dir), "validation_report"
    )
