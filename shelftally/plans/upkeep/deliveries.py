"""Track which branch export files have been ingested into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from shelftally.operators.joins import Dimension, join_on
from shelftally.session import materialize
from shelftally.sinks.versioned import KeyedTable

_FILE_KEY = ["source_file"]
_LEDGER_SCHEMA = (
    "source_file string, line_count bigint, id_checksum bigint, settings bigint"
)


class IngestionLedger:
    """Track each file's line count and line id checksum at the time of ingestion.

    Line ids do not reflect arrival order, and a file may arrive in parts. Comparing counts and
    checksums detects all new lines from two input columns, without scanning the target table.
    A file also counts as new if it was ingested with different ``settings``.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: int = 0, **options
    ) -> None:
        self.table = KeyedTable(spark, path, _LEDGER_SCHEMA, _FILE_KEY, **options)
        self.settings = settings

    def new_files(self, sales: DataFrame) -> DataFrame:
        """Return entries for the files in ``sales`` that are new or differ from the ledger."""
        file_stats = sales.groupBy(*_FILE_KEY).agg(
            count("*").alias("line_count"),
            bit_xor(xxhash64("line_id")).alias("id_checksum"),
            lit(self.settings).cast("bigint").alias("settings"),
        )
        return materialize(
            join_on(file_stats, self.table.read(), file_stats.columns, "left_anti")
        )

    def absent_files(self, sales: DataFrame) -> DataFrame:
        """Return entries for the files that have fewer lines in ``sales`` than were ingested."""
        line_counts = sales.groupBy(*_FILE_KEY).count()
        entries = join_on(self.table.read(), line_counts, _FILE_KEY, "left")
        return entries.filter("zeroifnull(count) < line_count")

    def record(self, files: DataFrame, step: int | None = None) -> None:
        """Upsert file entries into the ledger.

        Call this after their lines are written, or pass the ``step`` that their write will commit.
        """
        self.table.replace(self.table.next_version() if step is None else step, files)


def filter_lines_by_files(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the lines of ``sales`` whose source file is in ``files``."""
    file_lookup = Dimension(files.select(*_FILE_KEY), _FILE_KEY, match_nulls=True)
    return file_lookup.attach(sales, "left_semi", spread_by="line_id")
