"""List workbook files as a DataFrame and decode them into sheet rows across the cluster."""

from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    expr,
    floor,
    least,
    length,
    lit,
    split,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftally import filesystem
from shelftally.session import materialize, get_shuffle_partitions
from shelftally.sources import xlsx
from shelftally.sources.schemas import WORKBOOK_FILES
from shelftally.sources.tables import InputTables, MissingInputError, Source
from shelftally.task_files import list_folder, read_file

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

EXTENSION = ".xlsx"
ROOT_FOLDER = "."
# File content is either embedded in the table or read from a path by the decoding task.
FILE_CONTENT_COLUMNS = ("content", "path", "size_bytes")
ROWS_PER_BATCH = 5_000
# A workbook gets one additional split per this many bytes, up to MAX_SPLITS.
BYTES_PER_SHARE = 2 * 1024 * 1024
MAX_SPLITS = 16

_LISTING_SCHEMA = (
    "name string, is_file boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_DECODED_COLUMNS = {
    "sheet_index": ("bigint", pa.int64()),
    "sheet_name": ("string", pa.string()),
    "row_index": ("bigint", pa.int64()),
    "previous_row": ("bigint", pa.int64()),
    "cells": ("map<int,string>", pa.map_(pa.int32(), pa.string())),
    "error": ("string", pa.string()),
}


def workbook_files(spark: SparkSession, source: Source) -> DataFrame:
    """Load the offices' files from a ``workbook_files`` table, falling back to a folder scan."""
    tables = InputTables(spark, source)
    if isinstance(source, Mapping) or WORKBOOK_FILES in tables:
        return normalize_embedded_files(tables.raw(WORKBOOK_FILES))
    return scan_folders(spark, str(source))


def normalize_embedded_files(df: DataFrame) -> DataFrame:
    """Add the remaining :data:`FILE_CONTENT_COLUMNS` to a ``workbook_files`` table."""
    size = length("content").cast("bigint")
    return df.withColumns({"path": lit(None).cast("string"), "size_bytes": size})


def scan_folders(spark: SparkSession, root: str) -> DataFrame:
    """List files as ``folder``, ``file_name``, ``modified_at`` and :data:`FILE_CONTENT_COLUMNS`.

    Each direct subfolder of ``root`` is an office, and files directly in ``root`` belong to the
    office ``.``. Executors list the offices recursively, regardless of file name or size, without
    opening any file. Timestamps are in UTC.
    """
    if not filesystem.exists(spark, root):
        raise MissingInputError(f"Input folder {root} is missing")
    root = filesystem.qualify_path(spark, root).rstrip("/")
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def list_entries(folders_df: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for folder in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                entries = [
                    (f"{folder}/{name}", entry.is_file, entry.size, entry.mtime)
                    for name, entry in list_folder(root + folder, recursive)
                ]
                if entries:
                    yield pa.record_batch(list(zip(*entries)), schema)

        return materialize(folders_df.mapInArrow(list_partition, _LISTING_SCHEMA))

    top_level_df = list_entries(
        spark.range(1, numPartitions=1).selectExpr("'' AS name"), recursive=False
    )
    offices_df = top_level_df.where("NOT is_file").repartition(
        get_shuffle_partitions(spark), "name"
    )
    files_df = top_level_df.union(list_entries(offices_df, recursive=True)).where(
        "is_file"
    )
    path_parts = split(substr("name", lit(2)), "/", 2)
    return files_df.select(
        when(F.size(path_parts) > 1, path_parts[0])
        .otherwise(ROOT_FOLDER)
        .alias("folder"),
        element_at(path_parts, -1).alias("file_name"),
        "modified_at",
        lit(None).cast("binary").alias("content"),
        concat(lit(root), "name").alias("path"),
        "size_bytes",
    )


def decode_rows(
    files: DataFrame, sheets: Column | None = None, last_row: int = xlsx.MAX_ROWS
) -> DataFrame:
    """Decode each file's :data:`FILE_CONTENT_COLUMNS` into rows, passing other columns through.

    The output has three kinds of row:

    - one per sheet, with ``sheet_index`` and ``sheet_name`` but no ``row_index``;
    - one per non-empty sheet row, with ``cells`` keyed by column index and ``previous_row`` set
      to the index of the previous non-empty row, or -1;
    - at least one per file, with no sheet. Its ``error`` is set if the file is not a valid
      workbook. Rows are streamed, so such a file may emit partial output that must be discarded.

    ``sheets`` holds the sheet names to read from each file, or null for all. Rows after
    ``last_row`` are validated but not returned. Files are partitioned by ``folder`` and
    ``file_name``, and the sheets of a large file are distributed across several tasks. A single
    sheet is not splittable, but the XLSX format limits its size.
    """
    passthrough_df = files.drop(*FILE_CONTENT_COLUMNS)
    passthrough_columns = passthrough_df.columns
    output_fields = [
        *passthrough_df.dtypes,
        *[(name, ddl) for name, (ddl, _) in _DECODED_COLUMNS.items()],
    ]
    arrow_types = [arrow_type for _, arrow_type in _DECODED_COLUMNS.values()]

    def iter_decoded_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for file_index, (path, read_options) in enumerate(
            zip(batch["path"].to_pylist(), batch["_work"])
        ):
            # A fetch error fails the task instead of being reported as a corrupt workbook.
            content = (
                read_file(path) if path else batch["content"][file_index].as_buffer()
            )
            error_message = None
            try:
                for row in xlsx.iter_workbook_rows(content, **read_options.as_py()):
                    if (row.row_index or 0) <= last_row:
                        yield file_index, *row, None
            except xlsx.READ_ERRORS as error:
                error_message = f"{type(error).__name__}: {error}"
            yield file_index, None, None, None, None, {}, error_message

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_decoded_rows(batch)
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                file_indices, *decoded_columns = zip(*chunk)
                arrays = (
                    batch.select(passthrough_columns).take(list(file_indices)).columns
                )
                arrays += [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(decoded_columns, arrow_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    arrays, [name for name, _ in output_fields]
                )

    sheet_names = (lit(None) if sheets is None else sheets).cast("array<string>")
    num_splits = least(floor(col("size_bytes") / BYTES_PER_SHARE) + 1, lit(MAX_SPLITS))
    splits_df = (
        files.withColumn("shares", num_splits)
        .withColumn("share", expr("explode(sequence(0, shares - 1))"))
        .repartition(
            get_shuffle_partitions(files.sparkSession), "folder", "file_name", "share"
        )
        .withColumn("_work", struct(sheet_names.alias("sheets"), "share", "shares"))
    )
    schema = ", ".join(f"{name} {ddl}" for name, ddl in output_fields)
    return splits_df.mapInArrow(decode_partition, schema)
