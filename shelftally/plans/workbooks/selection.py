"""Select the source files for each office's inputs based on file names alone."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit

from shelftally.functions.headers import normalized_name
from shelftally.operators.joins import mark_members
from shelftally.sources.schemas import STANDARD_LAYOUT, Layout
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import EXTENSION, workbook_files

_SETTINGS_SCHEMA = "prefix string, all_files boolean, sheet string, header_row int, declared array<string>"


def input_settings(layout: Layout) -> Column:
    """Return the layout as a literal map column from input name to settings."""
    settings = {
        spec.name: {
            "prefix": spec.prefix,
            "all_files": spec.all_files,
            "sheet": spec.sheet,
            "header_row": spec.header_row,
            "declared": [normalized_name(header) for header in spec.headers],
        }
        for spec in layout
    }
    return from_json(
        lit(json.dumps(settings)), f"map<string, struct<{_SETTINGS_SCHEMA}>>"
    )


def find_matching_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file and matching input, with ``input_name`` and ``all_files`` added.

    Prefix matching is case- and accent-sensitive. Files in subfolders are ignored.
    """
    file_name = col("file_name")
    return (
        files.filter(file_name.endswith(EXTENSION) & ~file_name.contains("/"))
        .select("*", explode(input_settings(layout)).alias("input_name", "settings"))
        .filter("startswith(file_name, settings.prefix)")
        .selectExpr(*files.columns, "input_name", "settings.all_files")
    )


def select_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``folder``, ``input_name`` and ``file_name`` of each file to read.

    Each input uses the matching file whose name sorts last, or all matches if ``all_files`` is set.
    """
    return (
        find_matching_files(files.select("folder", "file_name"), layout)
        .groupBy("folder", "input_name", expr("IF(all_files, file_name, NULL) AS _own"))
        .agg(F.max("file_name").alias("file_name"))
        .drop("_own")
    )


def select_input_files(
    spark: SparkSession, source: Source, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """List the matching workbooks per folder and input, and flag those selected for reading."""
    files = workbook_files(spark, source)
    matches = find_matching_files(files, layout)
    return mark_members(matches, select_files(files, layout), "selected").select(
        "folder",
        "input_name",
        "file_name",
        col("selected").cast("boolean"),
        "size_bytes",
    )
