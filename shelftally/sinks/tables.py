"""Published tables: one folder per table, fully overwritten when a job is rerun."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelftally import filesystem
from shelftally.functions.cells import quoted
from shelftally.operators.joins import join_on
from shelftally.session import run_in_parallel

# Read/write options that preserve quotes, line breaks and leading/trailing whitespace.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_table(
    frame: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    file_format: str = "parquet",
) -> None:
    """Write ``frame`` as table ``name``, overwriting any existing table. Raises on failure.

    With ``keep_other_partitions``, dynamic partition overwrite replaces only the partitions present
    in ``frame``.
    """
    frame.write.save(
        f"{folder}/{name}",
        format=file_format,
        mode="overwrite",
        partitionBy=list(partition_by),
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
        **FORMAT_OPTIONS[file_format],
    )


def publish_table(
    frame: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``frame`` with :func:`write_table` and return the table read back from storage."""
    write_table(frame, folder, name, partition_by, file_format=file_format)
    reader = frame.sparkSession.read.schema(frame.schema).options(
        **FORMAT_OPTIONS[file_format]
    )
    table = reader.load(f"{folder}/{name}", file_format)
    return table.selectExpr(*map(quoted, frame.columns)) if partition_by else table


def replace_partitions(
    frame: DataFrame, folder: str, name: str, partitions: DataFrame
) -> None:
    """Overwrite the listed ``partitions`` with ``frame``, leaving the others unchanged.

    Dynamic overwrite only replaces partitions that receive rows, so listed partitions without rows
    are emptied explicitly. ``frame`` is read twice and should be materialized.
    """
    spark = frame.sparkSession
    keys = partitions.columns
    table_existed = filesystem.exists(spark, f"{folder}/{name}")
    write_table(frame, folder, name, keys, keep_other_partitions=True)
    if not table_existed:
        return
    empty_partitions = join_on(
        partitions.distinct(), frame.select(*keys).distinct(), keys, "left_anti"
    )
    for values in empty_partitions.toLocalIterator():
        dir_names = (
            filesystem.get_partition_dir_name(spark, *pair)
            for pair in zip(keys, values)
        )
        partition_path = "/".join([name, *dir_names])
        if filesystem.exists(spark, f"{folder}/{partition_path}"):
            write_table(frame.drop(*keys).limit(0), folder, partition_path)


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Publish the named tables in parallel and return each one read back from storage."""
    writes = [
        partial(publish_table, frame, folder, name, file_format=file_format)
        for name, frame in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_in_parallel(spark, *writes)))
