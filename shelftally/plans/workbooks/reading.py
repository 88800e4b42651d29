"""Decode the selected workbooks once, validate their layout, and align their columns by header."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    map_keys,
    map_values,
    max_by,
    min_by,
    sequence,
    size,
    transform,
    when,
)

from shelftally.functions.cells import apply_types
from shelftally.functions.headers import normalized_header
from shelftally.operators.joins import Dimension
from shelftally.operators.unions import union_all
from shelftally.plans.workbooks.selection import input_settings, select_files
from shelftally.session import materialize, stage
from shelftally.sources.schemas import Layout, WorkbookInput
from shelftally.sources.workbooks import FILE_CONTENT_COLUMNS, decode_rows
from shelftally.sources.xlsx import MAX_ROWS

OK = "ok"
# Input validation statuses, most severe first.
STATUSES = ("no_file", "unreadable", "no_sheet", "header_twice", "no_header", OK)

FILE_KEY = ["folder", "file_name"]
ORIGIN_COLUMNS = [*FILE_KEY, "sheet_index", "sheet_name", "row_index"]
SOURCE_ORDER = ["file_name", "sheet_index", "row_index"]

_SHEET_KEY = [*FILE_KEY, "input_name", "sheet_index"]


class Workbooks:
    """Read and validate the workbook inputs of multiple folders together.

    Args:
        files: all files in the folders, with their bytes or paths.
        layout: the inputs to read.
        chosen: ``folder``, ``file_name`` and ``input_name`` of the files to read, overriding the
            default selection.
        headers_only: validate each file in full, but discard its data rows.
    """

    def __init__(
        self,
        files: DataFrame,
        layout: Layout,
        chosen: DataFrame | None = None,
        headers_only: bool = False,
    ) -> None:
        self.files = files
        self.layout = layout
        self.chosen = select_files(files, layout) if chosen is None else chosen
        self._last_row = (
            max(spec.header_row for spec in layout) if headers_only else MAX_ROWS
        )
        self._settings = input_settings(layout)
        self._own = self._settings[col("input_name")]
        self.declared = self._own.declared

    @cached_property
    def _rows(self) -> DataFrame:
        """Decoded rows per ``input_name``, staged as data and layout partitions to allow pruning."""
        inputs = self.chosen.groupBy(*FILE_KEY).agg(
            collect_set("input_name").alias("inputs")
        )
        sheets = transform("inputs", lambda name: self._settings[name].sheet)
        decoded = decode_rows(
            self.files.select(*FILE_KEY, *FILE_CONTENT_COLUMNS).join(inputs, FILE_KEY),
            sheets=when(~exists(sheets, isnull), sheets),
            last_row=self._last_row,
        )
        return stage(
            decoded.withColumn("input_name", explode("inputs"))
            .withColumn("own", self._own)
            .filter(
                "coalesce(sheet_name = own.sheet AND row_index >= own.header_row, true)"
            )
            .withColumn(
                "part", expr("IF(row_index > own.header_row, 'data', 'layout')")
            )
            .drop("inputs", "own"),
            partition_by=["part"],
        )

    @cached_property
    def _layout_rows(self) -> DataFrame:
        """File and sheet marker rows, plus header rows with normalized ``headers``."""
        headers = transform(map_values("cells"), normalized_header)
        return self._rows.filter("part = 'layout'").withColumn("headers", headers)

    @cached_property
    def header_rows(self) -> DataFrame:
        """The header row of each input sheet, excluding unreadable files."""
        unreadable = self._layout_rows.filter("error IS NOT NULL").select(*FILE_KEY)
        return self._layout_rows.filter("row_index IS NOT NULL").join(
            unreadable, FILE_KEY, "left_anti"
        )

    @cached_property
    def file_status(self) -> DataFrame:
        """The validation ``status`` and any ``error`` for each selected file and input."""
        # Intersecting with the declared headers bounds what each sheet adds to the collected set.
        found_headers = flatten(collect_set(array_intersect(self.declared, "headers")))
        status = (
            when(expr("count(error) > 0"), "unreadable")
            .when(
                expr("count(sheet_name) = 0") & self._own.sheet.isNotNull(), "no_sheet"
            )
            .when(
                expr("bool_or(size(array_distinct(headers)) < size(headers))"),
                "header_twice",
            )
            .when(size(array_except(self.declared, found_headers)) > 0, "no_header")
            .otherwise(OK)
        )
        by_file = self._layout_rows.groupBy(*FILE_KEY, "input_name")
        return by_file.agg(status.alias("status"), F.max("error").alias("error"))

    @cached_property
    def input_status(self) -> DataFrame:
        """The most severe ``status`` per folder and input, with ``file_count`` and ``folder_ok``."""
        expected_inputs = self.files.select(
            "folder", explode(map_keys(self._settings)).alias("input_name")
        )
        worst_status = min_by(
            "status", array_position(lit(list(STATUSES)), col("status"))
        )
        # Each window partition holds only one row per input.
        all_ok = bool_and(col("status") == OK).over(Window.partitionBy("folder"))
        return materialize(
            union_all([self.file_status, expected_inputs])
            .groupBy("folder", "input_name")
            .agg(
                coalesce(worst_status, lit("no_file")).alias("status"),
                count("file_name").alias("file_count"),
            )
            .withColumn("folder_ok", all_ok)
        )

    def data_rows(
        self, accepted: DataFrame, headers: Column | None = None
    ) -> DataFrame:
        """Return the data rows matching ``accepted``, with ``values`` in declared column order.

        ``accepted`` has a subset of the columns ``folder``, ``file_name`` and ``input_name``.
        ``headers`` is an array of normalized headers that overrides the declared ones. Workbooks
        do not store blank rows, so these are restored up to the last non-empty row.
        """
        first_row = greatest("previous_row", self._own.header_row) + 1
        is_stored_row = col("row_index") == col("stored_row")
        values = transform("positions", lambda position: col("cells")[position])
        return (
            self._column_positions(
                accepted, self.declared if headers is None else headers
            )
            .attach(self._rows.filter("part = 'data'"), spread_by="row_index")
            .withColumnRenamed("row_index", "stored_row")
            .withColumn("row_index", explode(sequence(first_row, "stored_row")))
            .select(
                *_SHEET_KEY,
                "sheet_name",
                "row_index",
                when(is_stored_row, values).alias("values"),
            )
        )

    def _column_positions(self, accepted: DataFrame, headers: Column) -> Dimension:
        """Map each accepted sheet to the column ``positions`` of ``headers``, null where missing."""
        column_indexes = map_keys("cells")
        positions = transform(
            headers,
            lambda name: get(
                column_indexes, (array_position("headers", name) - 1).cast("int")
            ),
        )
        sheets = (
            self._layout_rows.filter("sheet_index IS NOT NULL")
            .join(accepted, accepted.columns, "left_semi")
            .groupBy(*_SHEET_KEY)
            .agg(max_by(positions, "row_index").alias("positions"))
        )
        return Dimension(materialize(sheets), _SHEET_KEY)

    def rows_of_sound_inputs(self, headers: Column | None = None) -> DataFrame:
        """Return the data rows of each valid input, even if others in its folder are invalid."""
        valid_inputs = self.input_status.filter(col("status") == OK)
        return self.data_rows(valid_inputs.select("folder", "input_name"), headers)

    def rows_of_sound_folders(self) -> DataFrame:
        """Return the data rows of folders whose inputs are all valid."""
        return self.data_rows(
            self.input_status.filter("folder_ok").select("folder", "input_name")
        )


def extract_declared_cells(spec: WorkbookInput) -> list[Column]:
    """Unpack the ``values`` array into one string column per declared header."""
    indexed_names = enumerate(spec.table.cells)
    return [expr(f"get(values, {index}) AS {name}") for index, name in indexed_names]


def parse_cells(data_rows: DataFrame, spec: WorkbookInput) -> DataFrame:
    """Return one input's rows with their origin columns and cells cast to the declared types."""
    rows = data_rows.filter(col("input_name") == spec.name)
    return apply_types(
        rows.select(*ORIGIN_COLUMNS, *extract_declared_cells(spec)), spec.table.cells
    )


def only(layout: Layout, name: str) -> WorkbookInput:
    """Look up an input in ``layout`` by name."""
    return {spec.name: spec for spec in layout}[name]
