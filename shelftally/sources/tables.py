"""Load imported sheet tables, validate their columns and apply types on demand."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftally import filesystem
from shelftally.functions.cells import apply_types, cast_columns_to_text
from shelftally.functions.headers import normalize_column_names
from shelftally.functions.months import to_period
from shelftally.operators.filters import keep_where
from shelftally.session import run_in_parallel
from shelftally.sources.schemas import SALES, TableSpec

# A folder containing <table>.parquet or <table>.csv, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]
# Typed sales partitioned by ``period``, which a folder may contain instead of the raw sales.
TYPED_SALES = "typed_sales"


class MissingInputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


class InputTables:
    """Opens each source table once. ``tables[spec]`` returns the typed DataFrame."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._source = source
        self._found: dict[TableSpec, DataFrame] = {}
        self._typed: dict[TableSpec, DataFrame] = {}

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec not in self._typed:
            raw_df = self.raw(spec)
            stored_df = self._stored_typed(spec)
            typed_df = (
                apply_types(raw_df, spec.cells)
                if stored_df is None
                else stored_df.drop("period")
            )
            self._typed[spec] = typed_df
        return self._typed[spec]

    def __contains__(self, spec: TableSpec) -> bool:
        if isinstance(self._source, Mapping):
            return spec.name in self._source
        return self._path(spec) is not None

    def dated_sales(self, periods: range | None = None) -> DataFrame:
        """Filter sales as in :func:`filter_by_period`, pruning partitions of stored typed sales."""
        stored_df = self._stored_typed(SALES)
        return (
            filter_by_period(self[SALES], periods)
            if stored_df is None
            else stored_df.filter(_in_periods(periods))
        )

    def spans_from_newest(self) -> Iterator[range | None]:
        """Yield exponentially growing period ranges that cover all dated sales, latest first.

        Raw sales are not partitioned by month, so they yield a single None.
        """
        if self._stored_typed(SALES) is None:
            yield None
            return
        partition_dirs = filesystem.matches(
            self.spark, self._path(SALES), "period=[0-9]*"
        )
        periods = sorted(
            int(name.removeprefix("period=")) for _, name in partition_dirs
        )
        chunk_size = 1
        while latest_periods := periods[-chunk_size:]:
            yield range(latest_periods[0], latest_periods[-1] + 1)
            periods = periods[:-chunk_size]
            chunk_size = 2 * chunk_size

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return exactly the table's declared columns, with cell values still as strings."""
        self.require(spec)
        return self.as_found(spec)

    def as_found(self, spec: TableSpec) -> DataFrame:
        """Return the declared columns present in the table, ignoring case and spacing in names."""
        if spec not in self._found:
            self._found[spec] = _select_declared_columns(self._open(spec), spec)
        return self._found[spec]

    def require(self, *specs: TableSpec) -> None:
        """Fail fast with a single error that lists every missing table and column."""
        errors = run_in_parallel(
            self.spark, *[partial(self._problem, spec) for spec in specs]
        )
        if any(errors):
            raise MissingInputError("; ".join(filter(None, errors)))

    def _problem(self, spec: TableSpec) -> str | None:
        try:
            actual_columns = self.as_found(spec).columns
        except MissingInputError as error:
            return str(error)
        missing_columns = [name for name in spec.columns if name not in actual_columns]
        return (
            f"Input {spec.name} lacks column {', '.join(missing_columns)}"
            if missing_columns
            else None
        )

    def _path(self, spec: TableSpec) -> str | None:
        names = [
            f"{spec.name}.parquet",
            f"{spec.name}.csv",
            *[TYPED_SALES] * (spec is SALES),
        ]
        paths = (f"{self._source}/{name}" for name in names)
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )

    def _stored_typed(self, spec: TableSpec) -> DataFrame | None:
        if spec is not SALES or isinstance(self._source, Mapping):
            return None
        if (path := self._path(spec)) != f"{self._source}/{TYPED_SALES}":
            return None
        provenance_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in spec.provenance.items()
        )
        schema = f"{provenance_schema}, {spec.typed_cell_schema}, period bigint"
        return self.spark.read.schema(schema).parquet(path)

    def _open(self, spec: TableSpec) -> DataFrame:
        if isinstance(self._source, Mapping):
            if spec.name in self._source:
                return self._source[spec.name]
        elif path := self._path(spec):
            if path.endswith(".csv"):
                return self.spark.read.csv(
                    path, header=True, multiLine=True, escape='"', enforceSchema=False
                )
            return self.spark.read.parquet(path)
        raise MissingInputError(f"Input {spec.name} is missing")


# Typed tables keyed by spec: a source's input tables, or any DataFrames with the same columns.
TypedTables = InputTables | Mapping[TableSpec, DataFrame]


def filter_by_period(sales_df: DataFrame, periods: range | None = None) -> DataFrame:
    """Add ``period`` to typed sales and filter to ``periods``, or to all valid months if None."""
    if periods is not None:
        # This predicate is pushed below the casts, so other years' remaining cells are not parsed.
        sales_df = sales_df.filter(
            col("ano").isin(sorted({period // 12 for period in periods}))
        )
    return keep_where(sales_df.withColumn("period", to_period()), _in_periods(periods))


def _in_periods(periods: range | None) -> Column:
    period = col("period")
    return (
        period.isNotNull()
        if periods is None
        else period.between(periods.start, periods.stop - 1)
    )


def _select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    if df.dtypes == list(spec.raw_types.items()):
        return df
    df = normalize_column_names(df)
    select_exprs = [
        (
            f"CAST({name.upper()} AS {spec.provenance[name]}) AS {name}"
            if name in spec.provenance
            else f"{name.upper()} AS {name}"
        )
        for name in spec.columns
        if name.upper() in df.columns
    ]
    return cast_columns_to_text(df.selectExpr(*select_exprs), spec.cells)
