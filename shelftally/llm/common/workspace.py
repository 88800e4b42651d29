"""Intermediate tables on shared storage, so losing an executor only reruns its own tasks."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shelftally import filesystem
from shelftally.session import new_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so check the writer's buffer size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class _PickleByValue:
    """Wrapper that unpickles to its value without needing its classes installed on executors."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query finishes instead of waiting for garbage collection."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with releasing_shuffles(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    filesystem.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that is deleted when the application exits."""
    return _materialize_at(df, new_folder(df.sparkSession, "result"))


class Workspace:
    """Context manager that tracks an operator's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return the resulting intermediate table."""
        path = new_folder(df.sparkSession, "step")
        table = _materialize_at(df, path)
        self._tables[id(table)] = table, path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store` to free disk. Later steps must not read them."""
        for table in tables:
            _, path = self._tables.pop(id(table))
            filesystem.delete_now(table.sparkSession, path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*[table for table, _ in self._tables.values()])
