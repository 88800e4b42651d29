"""Row numbers and running sums for groups of any size, up to the whole table.

A window sorts each group in a single task. These operators instead range-partition the rows evenly,
splitting large groups across partitions (``_slice``). Each partition is processed independently and
then offset by the totals of the preceding ones. The partitions are checkpointed because range
boundaries are sampled, and the totals are only valid for the exact rows they were computed from.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    ntile,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelftally.functions.cells import quoted
from shelftally.operators.joins import Dimension, join_on
from shelftally.session import materialize, get_shuffle_partitions, tasks_for

Order = Sequence[Column | str]
# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROWS_PER_TASK = 2**33


def sort_in_balanced_partitions(materialized: DataFrame, order: Order) -> DataFrame:
    """Sort like ``orderBy``, but derive the number of partitions from the row count."""
    num_partitions = tasks_for(materialized.sparkSession, materialized.count())
    return materialized.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )


def number_rows(
    frame: DataFrame,
    order: Order,
    name: str,
    within: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``, a consecutive 1-based row number by ``order`` within each group.

    Ties are broken arbitrarily. With no sort or group columns, the existing row order is kept.
    ``drop`` lists columns that are only needed for sorting and need not be materialized.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = frame.orderBy(*within, *order) if within or order else frame
    indexed = materialize(ordered.withColumns(position_cols).drop(*drop))
    partition_stats = indexed.groupBy("_slice", *within).agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )
    # The window is small: each group has at most one row per partition.
    running_count = F.sum("_size").over(Window.partitionBy(*within).orderBy("_slice"))
    keys = ["_slice", *within]
    offset = (running_count - expr("_size + _first - 1")).alias("_shift")
    offsets = Dimension(
        materialize(partition_stats.select(*keys, offset)), keys, match_nulls=True
    )
    columns = [quoted(column) for column in frame.columns if column not in drop]
    return offsets.attach(indexed).selectExpr(*columns, f"_place + _shift AS {name}")


def add_row_number_by_keys(
    frame: DataFrame,
    keys: Sequence[str],
    name: str,
    sample: DataFrame,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``, a consecutive 1-based row number by ascending ``keys`` with nulls last.

    Intended for wide rows; ``frame`` must be deterministic. Bucket boundaries come from a
    ``sample`` of a few hundred rows per task, which need not be rows of ``frame``. Bucket sizes are
    counted from the keys alone, so the full rows are computed once and never materialized.

    If ``lookup`` is given, the result of a null-safe left join on all shared columns is numbered.
    The shared columns must include the first key; trailing keys may come from the lookup alone.
    The join runs within each bucket, so the rows are still shuffled only once.
    """
    num_buckets = get_shuffle_partitions(frame.sparkSession)
    key = _sort_key([key for key in keys if key in frame.columns])
    tiles = sample.select(
        key.alias("key"), ntile(num_buckets).over(Window.orderBy(key)).alias("tile")
    )
    lower_bounds = (
        tiles.filter("tile > 1").groupBy("tile").agg(F.min("key").alias("key"))
    )
    cuts = materialize(lower_bounds.agg(sort_array(collect_list("key")))).scalar()
    bucketed = _with_range_bucket(frame, key, cuts, lambda value, bound: value >= bound)
    rows = bucketed.repartitionById(num_buckets, "_slice")
    sizes = bucketed.groupBy("_slice").count()
    if lookup is not None:
        shared_cols = [column for column in lookup.columns if column in frame.columns]
        lookup = _replicate_across_buckets(lookup, keys[0], cuts)
        rows = _join_within_buckets(
            rows, lookup.repartitionById(num_buckets, "_slice"), shared_cols
        )
        join_keys = ["_slice", *shared_cols]
        joined = join_on(
            bucketed.groupBy(*join_keys).count(),
            lookup.select(*join_keys),
            join_keys,
            "left",
        )
        sizes = joined.groupBy("_slice").agg(F.sum("count").alias("count"))
    # The unpartitioned window is small: one row per bucket.
    offset = F.sum("count").over(Window.orderBy("_slice")) - col("count")
    offsets = materialize(sizes.select("_slice", offset.alias("_before")))
    return (
        rows.sortWithinPartitions(*map(asc_nulls_last, keys))
        .withColumn("_place", monotonically_increasing_id() % _ROWS_PER_TASK)
        .join(broadcast(offsets), "_slice")
        .selectExpr(
            *map(quoted, rows.drop("_slice").columns), f"_before + _place + 1 AS {name}"
        )
    )


def _sort_key(keys: Sequence[str]) -> Column:
    fields = (
        f"{key} IS NULL AS null_{i}, {key} AS key_{i}" for i, key in enumerate(keys)
    )
    return expr(f"struct({', '.join(fields)})")


def _with_range_bucket(
    frame: DataFrame,
    key: Column,
    cuts: Column,
    is_beyond: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the bucket id ``_slice``: how many sorted boundaries in ``cuts`` the ``key`` is past."""
    # Binary search, one bit of the bucket id at a time. Out-of-range boundaries compare as null.
    bucketed = frame.withColumns({"_key": key, "_slice": lit(0)})
    bucket = col("_slice")
    for bit in reversed(
        range((get_shuffle_partitions(frame.sparkSession) - 1).bit_length())
    ):
        past_bound = is_beyond(col("_key"), get(cuts, bucket + (2**bit - 1)))
        bucketed = bucketed.withColumn(
            "_slice", when(past_bound, bucket + 2**bit).otherwise(bucket)
        )
    return bucketed.drop("_key")


def _replicate_across_buckets(
    lookup: DataFrame, first_key: str, cuts: Column
) -> DataFrame:
    """Replicate each row to every bucket (``_slice``) that can contain its ``first_key`` value."""

    def get_prefix(bound: Column) -> Column:
        return when(bound.isNotNull(), struct(bound["null_0"], bound["key_0"]))

    key = _sort_key([first_key])
    return (
        _with_range_bucket(
            lookup, key, cuts, lambda value, bound: value > get_prefix(bound)
        )
        .withColumnRenamed("_slice", "_lowest")
        .transform(
            _with_range_bucket,
            key,
            cuts,
            lambda value, bound: value >= get_prefix(bound),
        )
        .withColumn("_slice", explode(sequence("_lowest", "_slice")))
        .drop("_lowest")
    )


def _join_within_buckets(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames co-partitioned by ``_slice``, without a shuffle or sort."""
    aliases = {name: f"_right_{name}" for name in ("_slice", *keys)}
    # Null-safe equality on _slice would stop Spark from detecting the co-partitioning.
    conditions = [
        "_slice = _right__slice",
        *(f"{name} <=> {aliases[name]}" for name in keys),
    ]
    lookup = lookup.withColumnsRenamed(aliases).hint("shuffle_hash")
    return rows.join(lookup, expr(" AND ".join(conditions)), "left").drop(
        *aliases.values()
    )


def add_running_sums(
    frame: DataFrame, order: Order, within: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_total`` for each non-null amount.

    ``order`` must be unique within each group.
    """
    partitioned = materialize(
        frame.repartitionByRange(*within, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = ["_slice", *within]
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = []
    for name, amount in amounts.items():
        offset = zeroifnull(f"_{name}_before")
        total_offset = zeroifnull(f"_{name}_elsewhere")
        sums.append((F.sum(amount).over(running_window) + offset).alias(name))
        sums.append(
            (F.sum(amount).over(full_window) + total_offset).alias(f"{name}_total")
        )
    carryover = broadcast(_compute_carryover_sums(partitioned, within, amounts))
    return join_on(partitioned, carryover, keys, "left").select(*frame.columns, *sums)


def _compute_carryover_sums(
    partitioned: DataFrame, within: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute the sums to carry over from other partitions for groups that span several.

    Only a partition's first and last group can span, so there are at most two rows per partition.
    """
    partial_sums = partitioned.groupBy("_slice", *within).agg(
        *[F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    columns = [count("*").over(group_window).alias("_pieces")]
    for name in amounts:
        subtotal = col(f"_{name}")
        columns.append(F.sum(subtotal).over(preceding_window).alias(f"_{name}_before"))
        columns.append(
            (F.sum(subtotal).over(group_window) - subtotal).alias(f"_{name}_elsewhere")
        )
    return (
        partial_sums.select("_slice", *within, *columns)
        .filter("_pieces > 1")
        .drop("_pieces")
    )


def get_top_n_per_group(
    frame: DataFrame, order: Order, name: str, within: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``name``.

    Spark pushes a small window group limit below the shuffle, so no task receives a whole group.
    If ``n`` exceeds the threshold for that, all rows are numbered with :func:`number_rows`.
    """
    threshold = frame.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        return number_rows(frame, order, name, within).filter(col(name) <= n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    top_rows = frame.withColumn(name, row_number).filter(col(name) <= n)
    return top_rows.withColumn(name, col(name).cast("bigint"))
