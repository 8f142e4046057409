"""File I/O for tasks that use a directory shared by all executors.

Accepts local paths or URIs for any file system that Arrow supports, such as HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, dirname
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), (
            unquote(parsed.path) if parsed.scheme else uri
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even with concurrent task attempts."""
    filesystem, path = _locate(uri)
    temp_path = f"{dirname(path)}/.{basename(path)}.{uuid.uuid4().hex}"
    filesystem.create_dir(dirname(path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading, using zero-copy memory mapping on mounted file systems."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)
