"""Filtering that avoids recomputing expensive columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, when


def keep_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but evaluate each column in the condition only once.

    Spark pushes a regular filter below the type casts, so a value is parsed again for every
    comparison and once more for the output. Exploding an array that is null for rejected rows
    avoids this predicate pushdown.
    """
    return frame.withColumn("_kept", explode(when(condition, lit([True])))).drop(
        "_kept"
    )
