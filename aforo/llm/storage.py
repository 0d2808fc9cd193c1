"""Direct file I/O from Python on any filesystem that Arrow supports."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if urlparse(path).scheme in ("", "file"):
        local_path = path.removeprefix("file:").removeprefix("//")
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping if local and range reads otherwise."""
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def read_bytes(path: str) -> bytes:
    with open_random_access(path) as file:
        return file.read()


@contextmanager
def written(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, then move it to ``path`` on success."""
    filesystem, file_path = resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, file_path)
