"""Read input tables as file streams and run queries until all available input is processed."""

import re
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelftally import filesystem
from shelftally.sources.schemas import TableSpec
from shelftally.sources.tables import MissingInputError

BatchHandler = Callable[[DataFrame, int], None]

# Per-type sentinels that never occur in the input, used as defaults for a file's missing columns.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\u0000absent column'",
    "binary": "X'00616273656E74'",
    "bigint": "-9223372036854775807L",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
}
_MISSING_COLUMN_PATTERN = re.compile(r"Input \w+ lacks column \w+ in file [^\s,']+")


def read_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw rows from ``<table>.parquet``, a file or growing folder, with the declared schema.

    Without ``files_per_batch``, all pending files form one micro-batch. If a file is missing a
    column that the query uses, its batch fails and is reprocessed once the file is fixed.
    """
    path = f"{input_dir}/{spec.name}.parquet"
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Input {spec.name} is missing")
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = f"{filesystem.escape_glob(str(input_dir))}/{{{spec.name}}}.parquet"
    # Do not skip files that were copied with an old modification time.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    schema = StructType.fromDDL(spec.raw_schema)
    select_exprs = []
    for name, data_type in spec.raw_types.items():
        schema[name].metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[data_type]}
        message_expr = (
            f"'Input {spec.name} lacks column {name} in file ' || _metadata.file_name"
        )
        select_exprs.append(
            f"IF({name} = {_MISSING_COLUMN_SENTINELS[data_type]}, raise_error({message_expr}), {name}) {name}"
        )
    return reader.schema(schema).parquet(path).selectExpr(*select_exprs)


def run_available_now(folder: str, **writers: DataStreamWriter) -> None:
    """Run the named queries concurrently over all available input, checkpointing in ``folder``."""
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{folder}/progress/{name}")
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    except StreamingQueryException as error:
        if missing_column_match := _MISSING_COLUMN_PATTERN.search(str(error)):
            raise MissingInputError(missing_column_match[0]) from error
        raise
    finally:
        for query in queries:
            query.stop()


def build_batch_writer(stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new rows or updated aggregates to ``handler``."""
    return stream_df.writeStream.outputMode("update").foreachBatch(handler)
