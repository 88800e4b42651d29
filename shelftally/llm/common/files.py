"""Helpers for tasks to write and memory-map files in the shared directory."""

import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelftally import filesystem
from shelftally.session import resolve_output_folder
from shelftally.task_files import locate


def create_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the full URI of ``output_dir``, which must not exist, or of a new shared directory."""
    output_path = resolve_output_folder(spark, output_dir)
    if filesystem.exists(spark, output_path):
        raise FileExistsError(f"{output_path} already exists; name a new folder")
    return filesystem.qualify_path(spark, output_path)


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and move it to ``uri`` on success, so that task retries are safe.

    A failed write deletes its temporary file. Only a process that dies leaves one behind, as a
    hidden file.
    """
    fs, path = locate(uri)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    file = fs.open_output_stream(temp_path, compression=None)
    try:
        with file:
            yield file
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped if mounted, otherwise via byte-range reads."""
    fs, path = locate(uri)
    return fs.open_input_file(path)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named numeric arrays, which may differ in length, to one uncompressed Arrow file."""
    list_arrays = {
        name: pa.LargeListArray.from_arrays([0, len(values)], pa.array(values))
        for name, values in arrays.items()
    }
    batch = pa.record_batch(list_arrays)
    with created(uri) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read arrays written by :func:`write_arrays`, as memory-mapped views on mounted storage."""
    batch = pa.ipc.open_file(open_random_access(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def write_json(uri: str, value: object) -> None:
    """Write a small JSON metadata file describing a directory's contents."""
    with created(uri) as file:
        file.write(json.dumps(value).encode())


def read_json(uri: str) -> dict:
    """Read a metadata file written by :func:`write_json`."""
    with open_random_access(uri) as file:
        return json.loads(file.read())
