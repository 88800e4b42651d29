"""Compare results as multisets of rows, and get expected rows from the SQL definitions."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelftally.definitions import build_sql_definition
from tests.support.tables import SPECS


def run_reference_sql(name: str, data_dir: Path | str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SPECS:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.register(table, pq.read_table(path))
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*result.to_pydict().values()))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def snapshot_file_mtimes(root: Path | str) -> dict[Path, int]:
    """Return the mtime of every file under ``root``, for checking that a run changed nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_table_history(spark: SparkSession, table_dir: Path | str) -> DataFrame:
    """Read every row ever written to an incrementally updated table."""
    return spark.read.parquet(str(table_dir), recursiveFileLookup=True)
