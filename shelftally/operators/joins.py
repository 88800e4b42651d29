"""Join helpers that handle key skew and never broadcast a table of unknown size."""

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from shelftally.functions.cells import quoted
from shelftally.session import materialize, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.shelftally.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
BYTES_PER_FIELD = 16
HOT_KEY_SAMPLE = 0.02
SALT = "_salt"
_BITMAP_WORDS = 2**20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named keys, null-safe by default.

    Also use this to join group aggregates back to their rows. A window would put the whole group
    in one task, and so would a plain join, which reuses the aggregate's partitioning. Null-safe
    keys give each side its own shuffle, whose skewed partitions adaptive query execution splits.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def mark_members(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add the flag ``name``: 1 if the row matches ``members`` on all of its columns, else 0.

    The comparison is null-safe, and duplicates in ``members`` never duplicate a row.
    """
    flags = members.distinct().withColumn(name, lit(1).cast("bigint"))
    return join_on(rows, flags, members.columns, "left").fillna(0, [name])


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches of ``keys`` and non-matches.

    Only the possible matches need an exact join. Key types must match the rows' column types. The
    bitmap has a fixed size, so more keys raise the false positive rate but not the broadcast size.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_BITMAP_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast limit."""
    limit = _get_broadcast_limit(df.sparkSession)
    if limit <= 0:
        return False
    size_exprs = [f"{BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"zeroifnull(octet_length({quoted(field.name)}))")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"zeroifnull(octet_length(to_json({quoted(field.name)})))"
            )
    return (
        df.selectExpr(f"zeroifnull(sum({' + '.join(size_exprs)}))").collect()[0][0]
        <= limit
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Find keys with more than one task's share of the rows; there are always fewer than tasks.

    Sampling only affects how the work is distributed. Every row is joined, hot key or not.
    """
    hashes = df.select(xxhash64(*keys).alias("_key_hash"))
    counts = hashes.sample(HOT_KEY_SAMPLE, seed=0).groupBy("_key_hash").count()
    row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    salt_count = ceil(
        row_fraction * (num_tasks or get_shuffle_partitions(df.sparkSession))
    )
    return materialize(
        counts.select("_key_hash", salt_count.alias("_salts")).filter("_salts > 1")
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_salts``, the number of salt values for the row's key."""
    joined = df.join(broadcast(hot_keys), xxhash64(*keys) == col("_key_hash"), "left")
    return joined.fillna(1, ["_salts"]).drop("_key_hash")


def _salt_hot_keys(
    facts: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    *spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``facts`` and replicate their dimension rows for each salt value."""
    salt = pmod(xxhash64(*spread_by), col("_salts"))
    all_salts = explode(expr("sequence(0, _salts - 1)"))
    return (
        _with_salt_count(facts, keys, hot_keys).withColumn(SALT, salt).drop("_salts"),
        _with_salt_count(rows, keys, hot_keys)
        .withColumn(SALT, all_salts)
        .drop("_salts"),
    )


class Dimension:
    """A lookup table for a much larger fact table.

    Its size is estimated once, and it is broadcast if ``small``. Otherwise a shuffle join is used,
    with each hot key in the fact table salted in proportion to its share of the rows.

    Args:
        rows: the lookup table. Its non-key column names must differ from the fact table's.
        keys: the join keys, with the same names on both sides.
        match_nulls: whether to use null-safe equality on the keys.
        sized_by: a table at least as large as ``rows`` that is cheaper to measure.
        row_id: a unique row identifier column, for a lookup table that may have hot keys itself.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        match_nulls: bool = False,
        sized_by: DataFrame | None = None,
        row_id: str | None = None,
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.match_nulls = match_nulls
        self.row_id = row_id
        self.small = fits_broadcast(rows if sized_by is None else sized_by)

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy with filtered rows or a few extra columns, reusing the size estimate."""
        dimension = copy.copy(self)
        dimension.rows = rows
        return dimension

    def attach(
        self, facts: DataFrame, how: str = "inner", spread_by: str | None = None
    ) -> DataFrame:
        """Join ``facts`` to this dimension.

        ``spread_by`` names a column that distinguishes fact rows within a key, such as a line id.
        The salt is a hash of it, so partitioning is deterministic across task retries. Omit it for
        facts that are already aggregated to a bounded number of rows per key.
        """
        if self.small:
            return join_on(
                facts, broadcast(self.rows), self.keys, how, self.match_nulls
            )
        if spread_by is None:
            return join_on(facts, self.rows, self.keys, how, self.match_nulls)
        rows, keys = self.rows, self.keys
        if self.row_id and how in ("inner", "left"):
            (facts, rows), keys = self._in_parts(facts), [*keys, "_part"]
        facts, rows = _salt_hot_keys(
            facts, rows, keys, _find_hot_keys(facts, keys), spread_by
        )
        return join_on(facts, rows, [*keys, SALT], how, self.match_nulls).drop(
            SALT, "_part"
        )

    def attach_in_tasks(
        self,
        facts: DataFrame,
        num_tasks: int,
        spread_by: Sequence[str],
        skew_proxy: DataFrame,
    ) -> DataFrame:
        """Inner join with a single shuffle that any grouping by the keys and :data:`SALT` reuses.

        Fact rows with the same key and ``spread_by`` values get the same salt. Hot keys are
        detected in ``skew_proxy``, a table with the same keys as ``facts`` that is cheaper to read.
        """
        keys = [*self.keys, SALT]
        if self.small:
            salted = facts.withColumn(SALT, pmod(xxhash64(*spread_by), lit(num_tasks)))
            return self.attach(salted.repartition(num_tasks, *keys))
        hot_keys = _find_hot_keys(skew_proxy, self.keys, num_tasks)
        salted_dfs = _salt_hot_keys(facts, self.rows, self.keys, hot_keys, *spread_by)
        facts, rows = (df.repartition(num_tasks, *keys) for df in salted_dfs)
        return join_on(
            facts, rows.hint("shuffle_hash"), keys, "inner", self.match_nulls
        )

    def unmatched(self, facts: DataFrame) -> DataFrame:
        """Return dimension rows with no matching fact, shuffling only the facts' distinct keys."""
        fact_keys = facts.select(*self.keys).distinct()
        return join_on(self.rows, fact_keys, self.keys, "left_anti", self.match_nulls)

    def _in_parts(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt the dimension's own hot keys with ``_part`` and replicate their facts per part.

        Only non-empty parts are used, so that a left join produces no spurious unmatched rows.
        """
        rows = _with_salt_count(
            self.rows, self.keys, _find_hot_keys(self.rows, self.keys)
        )
        rows = rows.withColumn("_part", pmod(xxhash64(self.row_id), col("_salts")))
        # Safe to broadcast: at most two rows per task.
        parts = materialize(
            rows.filter("_salts > 1").select(*self.keys, "_part").distinct()
        )
        replicated = join_on(
            facts, broadcast(parts), self.keys, "left", self.match_nulls
        )
        return replicated.fillna(0, ["_part"]), rows.drop("_salts")


def build_key_lookup(df: DataFrame, key: str, flag_col: str) -> Dimension:
    """Build a lookup of distinct ``key`` values; a left join sets ``flag_col`` true on a match."""
    keys = df.select(key)
    return Dimension(
        keys.distinct().withColumn(flag_col, lit(True)), [key], sized_by=keys
    )
