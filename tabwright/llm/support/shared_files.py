"""Task-side file I/O in a folder shared by all executors.

Each task attempt writes to a unique file name and reports that name in its output. Only reported
files are read, so failed or duplicate attempts cannot corrupt the results.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_unique_file(folder: str, suffix: str, data: bytes | pa.Buffer) -> str:
    """Write data to a uniquely named file and return the file name."""
    name = f"{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve(f"{folder}/{name}")
    with filesystem.open_output_stream(path) as stream:
        stream.write(data)
    return name


def read(folder: str, name: str) -> pa.Buffer:
    filesystem, path = _resolve(f"{folder}/{name}")
    with filesystem.open_input_file(path) as stream:
        return stream.read_buffer()


def memory_map(folder: str, name: str) -> pa.Buffer:
    """Memory-map a file read-only, so that workers on a host share one copy in the page cache.

    Remote files are downloaded on first use and cached in the executor's local Spark directory.
    """
    filesystem, path = _resolve(f"{folder}/{name}")
    if not isinstance(filesystem, fs.LocalFileSystem):
        cache_dir = os.path.abspath(SparkFiles.getRootDirectory())
        path = os.path.join(cache_dir, name)
        if not os.path.exists(path):
            temp_name = write_unique_file(
                f"file:{cache_dir}", ".draft", read(folder, name)
            )
            os.replace(os.path.join(cache_dir, temp_name), path)
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()
