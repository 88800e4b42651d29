"""Inject a failure after a step's data files are written but before it is marked complete."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_while_writing(path: str) -> Iterator[None]:
    """Expect the block to fail on its first write under ``path``; other writes are unaffected."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, output_path, **options):
        if not output_path.startswith(path):
            return original_write(writer, output_path, **options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        original_write(writer, output_path, **options)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with (
        patch.object(DataFrameWriter, "parquet", write_then_fail),
        pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE),
    ):
        yield
