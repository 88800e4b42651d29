"""Load the offices' workbooks into typed staging tables with row-level provenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    size,
    struct,
    zeroifnull,
)

from shelftally.operators.grouping import get_first_per_key
from shelftally.operators.ranking import number_rows
from shelftally.operators.unions import union_with_label
from shelftally.plans.workbooks.reading import (
    FILE_KEY,
    OK,
    SOURCE_ORDER,
    Workbooks,
    only,
    parse_cells,
)
from shelftally.session import resolve_output_folder, stage
from shelftally.sinks.tables import publish_tables
from shelftally.sources.schemas import (
    STANDARD_LAYOUT,
    THRESHOLDS,
    Layout,
    WorkbookInput,
)
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files


def _read_input(
    spark: SparkSession, source: Source, input_spec: WorkbookInput
) -> DataFrame:
    workbooks = Workbooks(workbook_files(spark, source), (input_spec,))
    return parse_cells(workbooks.rows_of_sound_inputs(), input_spec)


def stack_sales_sheets(
    spark: SparkSession, source: Source, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Union all sheets of each office's current sales workbook, aligning columns by header.

    A column missing from a sheet is treated as blank for that sheet's rows.
    """
    return _read_input(spark, source, only(layout, "sales")).drop("sheet_name")


def stack_store_sheets(
    spark: SparkSession, source: Source, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Union the store sheets of the offices' current registry workbooks, skipping banner rows."""
    return _read_input(spark, source, only(layout, "stores")).drop(
        "sheet_index", "sheet_name"
    )


def stack_catalog_files(
    spark: SparkSession, source: Source, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Union the catalog sheets of all of an office's programme workbooks, keeping duplicates.

    ``source_order`` is the row number within each folder, ordered by file name and row position.
    """
    input_spec = only(layout, "catalog")
    rows = number_rows(
        _read_input(spark, source, input_spec), SOURCE_ORDER, "source_order", ["folder"]
    )
    return rows.select(*FILE_KEY, "row_index", "source_order", *input_spec.table.cells)


def _build_staging_table(data_rows: DataFrame, input_spec: WorkbookInput) -> DataFrame:
    rows = parse_cells(data_rows, input_spec)
    if input_spec.table is not THRESHOLDS:
        return rows
    rows_with_id = rows.withColumn("row_id", struct(*SOURCE_ORDER))
    return get_first_per_key(rows_with_id, ["folder", "bu"]).select(*rows.columns)


def stage_workbook_inputs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write one typed table per input from all valid workbooks and return load statistics.

    Thresholds are deduplicated to the first row per folder and BU; other inputs keep all their
    rows. ``staged_rows`` is counted from the written tables.
    """
    workbooks = Workbooks(workbook_files(spark, source), layout)
    rows = stage(workbooks.rows_of_sound_inputs(), partition_by=["input_name"])
    staged_tables = publish_tables(
        {spec.name: _build_staging_table(rows, spec) for spec in layout},
        resolve_output_folder(spark, output_dir),
    )
    keys = ["folder", "input_name"]
    non_null_count = zeroifnull(array_size(array_compact("values")))
    input_counts = rows.groupBy(*keys).agg(
        count("*").alias("data_rows"),
        F.sum(size(workbooks.declared) - non_null_count).alias("null_cells"),
    )
    staged_counts = (
        union_with_label(
            {name: table.select("folder") for name, table in staged_tables.items()},
            "input_name",
        )
        .groupBy(*keys)
        .agg(count("*").alias("staged_rows"))
    )
    return (
        workbooks.input_status.filter(col("status") == OK)
        .select(*keys, "file_count")
        .join(input_counts, keys, "left")
        .join(staged_counts, keys, "left")
        .fillna(0)
    )
