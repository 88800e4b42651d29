"""Versioned Parquet tables with atomic commits.

Each version is an ordinary Spark write to its own folder, and is committed once Spark writes the
``_SUCCESS`` marker. A job that fails mid-write therefore leaves the table unchanged. Rewriting a
committed version is a no-op, which makes micro-batch replays idempotent. A table supports only one
writer at a time.

With ``by_month``, a table is partitioned by ``ano`` and ``mes_num``, so lookups and writes touch
only the months they reference. Once a partition has more than ``max_changes`` versions, the next
write to it also compacts it into a snapshot, and its earlier versions are no longer read.

To commit several tables atomically, pass the table written last as ``confirmed_by`` to the others.
Their versions become visible only once that table commits the same version number.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, when

from shelftally import filesystem
from shelftally.functions.months import is_valid_month
from shelftally.operators.joins import Dimension, join_on, split_by_bloom_filter

SNAPSHOT_SUFFIX = ".snapshot"
CHANGE_SUFFIX = ".change"


class _SteppedTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_month: bool = False,
        max_changes: int | None = 20,
        confirmed_by: "_SteppedTable | None" = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by_month = by_month
        self.max_changes = max_changes
        self.confirmed_by = confirmed_by
        self.empty = spark.createDataFrame([], schema).limit(0)
        month = when(is_valid_month(), expr("string(ano * 100 + mes_num)")).otherwise(
            "undated"
        )
        self._partition = month if by_month else lit("all")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at the latest version, or at version ``as_of``."""
        histories = self._histories(as_of)
        return self._rows(histories.values()) if histories else self.empty

    def look_up(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows that match ``keys``. For a small key set, the table is not shuffled."""
        histories = self._named_by(keys, self._histories(as_of))
        if not histories:
            return self.empty
        lookup_keys = Dimension(keys.distinct(), keys.columns, match_nulls=True)
        return lookup_keys.attach(self._rows(histories), "left_semi")

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._finished(), default=None)

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self._finished(), default=-1) + 1

    @abstractmethod
    def _rows(self, histories: Collection[list[str]]) -> DataFrame:
        """Read the current rows from the given partition histories."""

    def _finished(self) -> set[int]:
        markers = filesystem.matches(self.spark, self.path, "*/_SUCCESS")
        versions = {int(version_dir) for version_dir, _ in markers}
        return (
            versions & self.confirmed_by._finished() if self.confirmed_by else versions
        )

    def _histories(self, as_of: int | None) -> dict[str, list[str]]:
        """Map each partition to its committed folders, from its last snapshot up to ``as_of``."""
        committed = self._finished()
        histories = defaultdict(list)
        folders = filesystem.matches(self.spark, self.path, "*/part=*")
        for version_dir, name in sorted(
            folders, key=lambda folder: (folder[0], CHANGE_SUFFIX in folder[1])
        ):
            if int(version_dir) in committed and (
                as_of is None or int(version_dir) <= as_of
            ):
                history = histories[name.removeprefix("part=").partition(".")[0]]
                if name.endswith(SNAPSHOT_SUFFIX):
                    history.clear()
                history.append(f"{self.path}/{version_dir}/{name}")
        return histories

    def _named_by(
        self, rows: DataFrame, histories: dict[str, list[str]]
    ) -> list[list[str]]:
        """Prune ``histories`` to the partitions that ``rows`` can belong to.

        The collect is bounded by the number of distinct months.
        """
        if not (
            histories and self.by_month and {"ano", "mes_num"} <= set(rows.columns)
        ):
            return list(histories.values())
        months = rows.select(self._partition).distinct().collect()
        return [histories[month] for (month,) in months if month in histories]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.empty.dtypes
            ]
        )

    def _write(self, version: int, changes: DataFrame) -> None:
        """Write ``changes`` as ``version``, unless that version is already committed."""
        if version in self._finished():
            return
        rows = changes.withColumn("part", concat(self._partition, lit(CHANGE_SUFFIX)))
        if self.max_changes is not None:
            histories = self._histories(version - 1).items()
            over_limit = {
                name: folders
                for name, folders in histories
                if len(folders) > self.max_changes
            }
            if to_compact := self._named_by(changes, over_limit):
                snapshot_partition = concat(self._partition, lit(SNAPSHOT_SUFFIX))
                snapshot = self._rows(to_compact).withColumn("part", snapshot_partition)
                rows = rows.unionByName(snapshot, allowMissingColumns=True)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy("part")
        writer.parquet(f"{self.path}/{version:012d}", mode="overwrite")


class AppendTable(_SteppedTable):
    """An append-only table in which each version adds its rows exactly once."""

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as ``version`` and return that version's stored rows."""
        self._write(version, self._conform(rows))
        change_dirs = filesystem.matches(
            self.spark, self.path, f"{version:012d}/part=*{CHANGE_SUFFIX}"
        )
        folders = [
            f"{self.path}/{version_dir}/{name}" for version_dir, name in change_dirs
        ]
        return self._rows([folders]) if folders else self.empty

    def unseen(
        self, rows: DataFrame, *keys: str, as_of: int | None = None
    ) -> DataFrame:
        """Return the ``rows`` whose ``keys`` are not yet in the table."""
        return rows.join(
            self.look_up(rows.select(*keys), as_of), list(keys), "left_anti"
        )

    def _rows(self, histories: Collection[list[str]]) -> DataFrame:
        folders = [folder for history in histories for folder in history]
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable(_SteppedTable):
    """A table in which each version replaces all rows for the keys it contains.

    A key may have one row, as in an upsert, or many, such as the lines for a store and month. With
    ``by_month``, the keys must include the month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ) -> None:
        super().__init__(spark, path, schema, **options)
        self.keys = list(keys)

    def replace(
        self, version: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``rows``, and delete any other keys in ``cleared``."""
        changes = self._conform(rows)
        if cleared is not None:
            tombstones = cleared.select(*self.keys, lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            version, changes.withColumn("_version", lit(version).cast("bigint"))
        )

    def _rows(self, histories: Collection[list[str]]) -> DataFrame:
        frames = []
        if unchanged_folders := [
            history[0] for history in histories if len(history) == 1
        ]:
            frames.append(self._scan(unchanged_folders))
        if changed_histories := [history for history in histories if len(history) > 1]:
            frames.append(self._merged(changed_histories))
        rows = reduce(DataFrame.unionByName, frames)
        return rows.filter("_cleared IS NULL").select(*self.empty.columns)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _cleared boolean, _version bigint"
        )
        return reader.parquet(*folders)

    def _merged(self, histories: Collection[list[str]]) -> DataFrame:
        """Return each key's latest rows. Base rows ruled out by the Bloom filter skip the join."""
        changes = self._scan(
            [folder for history in histories for folder in history[1:]]
        )
        base_rows = self._scan([history[0] for history in histories])
        candidate_rows, unchanged_rows = split_by_bloom_filter(
            base_rows, changes.select(*self.keys)
        )
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max("_version").alias("_newest")
        )
        rows = join_on(
            candidate_rows.unionByName(changes), latest_versions, self.keys, "left"
        )
        rows = rows.filter("_newest IS NULL OR _version = _newest").drop("_newest")
        return unchanged_rows.unionByName(rows)
