"""Executor-side file access for the Hadoop-style URIs that Spark uses."""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI (not percent-encoded, ``s3a`` for S3) to a file system and path."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + path


def read_file(uri: str) -> pa.Buffer:
    """Read a file of any size, memory-mapping it if locally mounted and downloading it otherwise."""
    filesystem, path = locate(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_buffer()


def list_folder(uri: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the relative path and info of each folder entry, including hidden and empty files."""
    filesystem, path = locate(uri)
    for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=recursive)):
        yield entry.path.removeprefix(path).lstrip("/"), entry
