"""Reduce each group to one row, using partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, struct, when

from shelftally.session import tasks_for


def in_even_tasks(stored: DataFrame, keys: Sequence[str], copies: int = 1) -> DataFrame:
    """Repartition by ``keys``, sizing the partition count for ``copies`` times the row count.

    Use this for groups so small that partial aggregation would fill memory without shrinking the
    shuffle. Any later grouping that includes the keys needs no further shuffle.
    """
    return stored.repartition(
        tasks_for(stored.sparkSession, copies * stored.count()), *keys
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Keep the first row per key, dropping null keys. ``order_col`` must be unique within a key."""
    value_cols = [name for name in df.columns if name not in keys]
    first_values = [
        expr(f"min_by({name}, {order_col}) AS {name}") for name in value_cols
    ]
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*first_values)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the mode of pre-counted values, ignoring nulls and breaking ties by smallest value."""
    sort_key = struct(-col(count_col), col(value_col))
    return min_by(value_col, when(col(value_col).isNotNull(), sort_key))
