"""Spark session setup and shared storage for data that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelftally import filesystem

log = logging.getLogger(__name__)

TASK_ROWS_SETTING = "spark.shelftally.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelftally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to fit each task's rows in memory, at least one per core."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(-(-row_count // rows_per_task), spark.sparkContext.defaultParallelism)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    Waits for all steps and returns their results in order. If any failed, raises the first error
    in argument order.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelftally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/shelftally/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path inside the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    folder = new_folder(spark, "output")
    log.info("No output folder was given; writing to %s", folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to a reliable checkpoint and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so readers can prune columns and partitions."""
    spark = frame.sparkSession
    path = new_folder(spark, "stage")
    frame.write.partitionBy(*partition_by).parquet(path)
    filesystem.delete_on_exit(spark, path)
    return spark.read.schema(frame.schema).parquet(path)
