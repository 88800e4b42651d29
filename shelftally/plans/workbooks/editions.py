"""Diff each office's latest workbooks against their previous editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, when

from shelftally.operators.ranking import get_top_n_per_group
from shelftally.operators.unions import union_all
from shelftally.plans.workbooks.reading import OK, Workbooks, parse_cells
from shelftally.plans.workbooks.selection import find_matching_files
from shelftally.session import materialize, resolve_output_folder, stage
from shelftally.sinks.tables import publish_tables
from shelftally.sources.schemas import STANDARD_LAYOUT, Layout, WorkbookInput
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files

# Grouping keys used to report the changes in each input.
REPORT_KEYS = {
    "stores": ("cnpj", "NULL"),
    "thresholds": ("bu", "NULL"),
    "focus_items": ("ean_regular", "NULL"),
    "numeric_categories": ("ppa", "NULL"),
    "targets": ("kpi", "bu"),
    "sales": ("ano", "mes_num"),
}
_INPUT_KEY = ["folder", "input_name"]


def _pair_editions(files: DataFrame, layout: Layout) -> DataFrame:
    """Return ``previous_file`` and ``current_file`` for each input with at least two editions."""
    matches = find_matching_files(files.select("folder", "file_name"), layout)
    return (
        get_top_n_per_group(matches, [desc("file_name")], "recency", _INPUT_KEY, 2)
        .groupBy(*_INPUT_KEY)
        .agg(
            F.min("file_name").alias("previous_file"),
            F.max("file_name").alias("current_file"),
        )
        .filter("previous_file < current_file")
    )


def _count_distinct_rows(rows: DataFrame, spec: WorkbookInput) -> DataFrame:
    """Return an input's distinct typed rows with their report keys and per-file ``count``."""
    keys = [
        f"string({key}) AS key_{n}"
        for n, key in enumerate(REPORT_KEYS[spec.name], start=1)
    ]
    row_counts = (
        parse_cells(rows, spec)
        .groupBy("folder", "file_name", *spec.table.cells)
        .count()
    )
    return row_counts.selectExpr("*", f"'{spec.name}' AS input_name", *keys)


def diff_workbook_editions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Report what was added, changed or removed between each office's two latest editions.

    Old and new rows match if all their typed cells are equal, regardless of row order. Returns one
    row per store, BU, item, category, target or sales month with unmatched rows, and writes those
    rows to ``unpaired_rows``. An input is skipped and reported if either edition fails validation.
    """
    layout = tuple(
        spec for spec in layout if spec.name in REPORT_KEYS and not spec.all_files
    )
    files = workbook_files(spark, source)
    editions = materialize(_pair_editions(files, layout))
    both_files = explode(array("previous_file", "current_file")).alias("file_name")
    workbooks = Workbooks(
        files, layout, chosen=editions.select(*_INPUT_KEY, both_files)
    )
    invalid_files = materialize(workbooks.file_status.filter(col("status") != OK))
    valid_editions = editions.join(invalid_files, _INPUT_KEY, "left_anti")
    rows = stage(
        workbooks.data_rows(valid_editions.select(*_INPUT_KEY)),
        partition_by=["input_name"],
    )

    row_counts = union_all(_count_distinct_rows(rows, spec) for spec in layout).join(
        editions, _INPUT_KEY
    )
    is_old = col("file_name") == col("previous_file")
    comparison = stage(
        row_counts.groupBy(*row_counts.drop("file_name", "count").columns).agg(
            F.sum(when(is_old, col("count")).otherwise(0)).alias("old"),
            F.sum(when(is_old, 0).otherwise(col("count"))).alias("new"),
        )
    )
    unmatched = comparison.filter("old != new").selectExpr(
        "IF(old > new, previous_file, current_file) AS file_name",
        "abs(old - new) AS copies",
        "*",
    )
    unmatched = unmatched.drop("previous_file", "current_file", "old", "new")
    tables = {"unpaired_rows": unmatched, "skipped_inputs": invalid_files}
    publish_tables(tables, resolve_output_folder(spark, output_dir))

    change_type = when(F.sum("old") == 0, "added").when(F.sum("new") == 0, "removed")
    return (
        comparison.groupBy(*_INPUT_KEY, "key_1", "key_2", "previous_file")
        .agg(
            change_type.otherwise("changed").alias("change_type"),
            expr("sum(least(old, new)) AS rows_kept"),
            expr("sum(greatest(old - new, 0)) AS rows_lost"),
            expr("sum(greatest(new - old, 0)) AS rows_new"),
        )
        .filter("rows_lost + rows_new > 0")
    )
