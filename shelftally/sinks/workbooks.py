"""Export tables to workbooks in parallel: Spark partitions and sorts rows, and tasks write files.

Each table is split into shards that fit in a sheet, and each workbook is written by a single task.
A rerun overwrites workbooks by name. Stale workbooks from an earlier, larger export are overwritten
with empty placeholders, so the folder contents always match what the latest export reports.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    replace,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructType

from shelftally import filesystem
from shelftally.functions.cells import quoted
from shelftally.operators.ranking import number_rows
from shelftally.operators.unions import union_all
from shelftally.session import materialize, get_shuffle_partitions, tasks_for
from shelftally.sinks import xlsx
from shelftally.sources.workbooks import ROOT_FOLDER, scan_folders
from shelftally.sources.xlsx import MAX_ROWS

# Serialize the encoder with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ROWS_PER_WORKBOOK = 50_000
MAX_DATA_ROWS = MAX_ROWS - 1
UNUSED_SHEET = "Unused"

# Sheet names accepted by spreadsheet applications.
_SHEET_NAME_PATTERN = re.compile(r"[^\[\]:*?/\\]{1,31}")
_READ_BACK_SCHEMA = (
    "file_name string, sheet_name string, rows bigint, numbers array<array<double>>"
)


def assign_shards(
    frame: DataFrame, position_col: str, rows_per_shard: int
) -> DataFrame:
    """Add ``shard`` and ``row_no`` (offset for the header) from a gapless, 1-based position."""
    if not 0 < rows_per_shard <= MAX_DATA_ROWS:
        raise ValueError(f"A sheet holds from 1 to {MAX_DATA_ROWS} data rows")
    return frame.withColumns(
        {
            "shard": expr(f"({position_col} - 1) DIV {rows_per_shard} + 1"),
            "row_no": expr(f"({position_col} - 1) % {rows_per_shard} + 2"),
        }
    )


def workbook_name(prefix: Column) -> Column:
    """Build the file name for a row's ``shard``, such as ``detalhe-00012.xlsx``."""
    shard = F.col("shard").cast("string")
    padded = lpad(shard, greatest(length(shard), lit(5)), "0")
    return concat(prefix, lit("-"), padded, lit(".xlsx")).alias("file_name")


def _shard_from_file_name() -> Column:
    return substring_index(substring_index("file_name", "-", -1), ".", 1).cast("bigint")


def _repartition_by_shard(rows: DataFrame, row_count: int) -> DataFrame:
    """Assign shards to partitions round-robin; hashing only a few shards would cause skew."""
    prefix = replace("file_name", substring_index("file_name", "-", -1))
    # Each task sorts all its rows before writing, so a large export needs more partitions.
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        tasks_for(rows.sparkSession, row_count),
    )
    return rows.repartitionById(
        num_partitions,
        pmod(F.hash(prefix) + _shard_from_file_name(), num_partitions).cast("int"),
    )


def _cell_text(name: str, data_type: DataType) -> Column:
    value = F.col(quoted(name))
    if isinstance(data_type, (DoubleType, FloatType)):
        value = when(F.abs(value) < math.inf, value)
    return value.cast("string")


@dataclass(frozen=True)
class Sheet:
    """A table mapped to a named sheet in one or more workbooks.

    Numbers are written as numeric cells and everything else as text. Nulls and non-finite numbers
    are left empty.

    Attributes:
        name: the sheet name.
        headers: mapping from each column to write to its header text.
        rows: the data, with each row's target ``file_name`` and ``row_no`` (starting at 2).
        files: every ``file_name`` that contains the sheet, even if it has only a header row.
    """

    name: str
    headers: Mapping[str, str]
    rows: DataFrame
    files: DataFrame

    def __post_init__(self) -> None:
        if not _SHEET_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a sheet")

    @classmethod
    def of_shards(
        cls, name: str, headers: Mapping[str, str], rows: DataFrame, prefix: str
    ) -> Self:
        """Build a sheet from :func:`assign_shards` output. Shard 1 is included even if empty."""
        file_name = workbook_name(lit(prefix))
        later_shards = rows.where("row_no = 2 AND shard > 1").select("shard")
        shards = later_shards.union(rows.sparkSession.range(1, 2, numPartitions=1))
        return cls(name, headers, rows.select("*", file_name), shards.select(file_name))

    def number_columns(self) -> set[int]:
        """Return the indices of the numeric columns."""
        types = (self.rows.schema[name].dataType for name in self.headers)
        return {
            index for index, dtype in enumerate(types) if isinstance(dtype, NumericType)
        }

    def cells(self) -> DataFrame:
        """Return the header and data rows, each with its ``cells`` as an array of strings."""
        header_cells = lit(list(self.headers.values())).alias("cells")
        data_cells = [
            _cell_text(name, self.rows.schema[name].dataType) for name in self.headers
        ]
        header_rows = self.files.select(
            "file_name", lit(1).alias("row_no"), header_cells
        )
        return header_rows.union(
            self.rows.select("file_name", "row_no", array(*data_cells))
        )


def _build_placeholder_sheet(sheets: Sequence[Sheet], path: str) -> Sheet:
    """Build an empty sheet to overwrite stale workbooks at ``path`` not used by ``sheets``."""
    is_export_file = (F.col("folder") == ROOT_FOLDER) & F.col("file_name").rlike(
        r"^[^~].*-\d{5,}\.xlsx$"
    )
    existing_files = (
        scan_folders(sheets[0].rows.sparkSession, path)
        .where(is_export_file)
        .select("file_name")
    )
    target_files = union_all(sheet.files.select("file_name") for sheet in sheets)
    stale_files = existing_files.join(target_files, "file_name", "left_anti")
    empty_rows = stale_files.selectExpr("file_name", "2 AS row_no", "'' AS note").limit(
        0
    )
    return Sheet(
        UNUSED_SHEET,
        {"note": "The latest export has no rows here"},
        empty_rows,
        stale_files,
    )


def write_workbooks(
    sheets: Sequence[Sheet],
    folder: str,
    export_dir: str,
    checked_columns: Sequence[int] = (),
) -> DataFrame:
    """Write the sheets, in tab order, to ``export_dir`` under ``folder`` and read them back.

    Returns one row per chunk of each written sheet: ``file_name`` (relative to ``folder``),
    ``shard``, ``sheet_name``, ``rows`` (the row count, including headers) and ``numbers`` (a list
    of numeric cell values for each index in ``checked_columns``).
    """
    if filesystem.exists(sheets[0].rows.sparkSession, f"{folder}/{export_dir}"):
        sheets = [*sheets, _build_placeholder_sheet(sheets, f"{folder}/{export_dir}")]
    rows = union_all(
        sheet.cells().withColumn("tab", lit(n)) for n, sheet in enumerate(sheets)
    )
    root = filesystem.qualify_path(rows.sparkSession, folder)
    sheet_specs = [(sheet.name, sheet.number_columns()) for sheet in sheets]
    schema = to_arrow_schema(StructType.fromDDL(_READ_BACK_SCHEMA))

    def render_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, bytes]]:
        for batch in batches:
            key_columns = batch.select(["file_name", "tab", "is_header"]).columns
            files, tabs, header_flags = (
                col.to_numpy(zero_copy_only=False) for col in key_columns
            )
            row_counts = Counter(zip(files, tabs.tolist(), header_flags.tolist()))
            xml_rows = {}
            for (file_name, tab, is_header), row_count in row_counts.items():
                sheet_name, numeric_columns = sheet_specs[tab]
                # Render small sheets from many files together to amortize the fixed overhead.
                if (tab, is_header) not in xml_rows:
                    group = batch.filter((tabs == tab) & (header_flags == is_header))
                    numeric_columns = () if is_header else numeric_columns
                    xml_rows[tab, is_header] = xlsx.render_rows_xml(
                        group["row_no"], group["cells"], numeric_columns
                    )
                xml = xlsx.encode_rows(islice(xml_rows[tab, is_header], row_count))
                yield f"{export_dir}/{file_name}", sheet_name, xml

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(render_batches(batches), itemgetter(0)):
            xlsx.save_workbook(f"{root}/{path}", (chunk[1:] for chunk in chunks))
            records = [
                (path, *stats)
                for stats in xlsx.read_back(f"{root}/{path}", checked_columns)
            ]
            yield pa.record_batch(list(zip(*records)), schema)

    chunk_stats = (
        _repartition_by_shard(rows, sum(sheet.rows.count() for sheet in sheets))
        .sortWithinPartitions("file_name", "tab", "row_no")
        .withColumn("is_header", F.col("row_no") == 1)
        .mapInArrow(write_partition, _READ_BACK_SCHEMA)
    )
    return materialize(chunk_stats).withColumn("shard", _shard_from_file_name())


def aggregate_sheet_totals(chunk_stats: DataFrame, *totals: Column) -> DataFrame:
    """Aggregate chunk statistics to one row per sheet, with ``data_rows`` and extra ``totals``."""
    data_rows = (F.sum("rows") - 1).alias("data_rows")
    return chunk_stats.groupBy("sheet_name", "shard", "file_name").agg(
        data_rows, *totals
    )


def export_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    prefix: str = "export",
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export the named tables as workbook sheets, sharding large tables across workbooks.

    Row order is preserved. Files are written to ``<prefix>_workbooks`` under ``folder``.
    Returns the row count of each written sheet.
    """
    sheets = []
    for sheet_name, table in tables.items():
        # Rename columns by position to avoid collisions with the row numbering and shard columns.
        headers = {
            f"cell_{index}": header for index, header in enumerate(table.columns)
        }
        numbered = number_rows(table.toDF(*headers), [], "place")
        rows = assign_shards(numbered, "place", rows_per_workbook)
        sheets.append(Sheet.of_shards(sheet_name, headers, rows, prefix))
    return aggregate_sheet_totals(
        write_workbooks(sheets, folder, f"{prefix}_workbooks")
    )
