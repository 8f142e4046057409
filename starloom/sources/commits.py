"""A commit log of small, versioned JSON files on any Hadoop file system.

The highest version holds the current state.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_APPEND_LOCK = threading.Lock()


class ConcurrentCommitError(RuntimeError):
    """Raised when another process commits the same version first; the job can be retried."""


def _get_file_system(spark: SparkSession, location: str) -> JavaObject:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.hadoop.fs.Path(location).getFileSystem(hadoop_conf)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so it resolves consistently across Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return _get_file_system(spark, location).makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    statuses = _get_file_system(spark, pattern).globStatus(
        spark._jvm.org.apache.hadoop.fs.Path(pattern)
    )
    return [status.getPath().toString() for status in statuses or ()]


def archive_and_replace(
    spark: SparkSession, source_dir: str, target_dir: str, archive_dir: str
) -> None:
    """Rename ``source_dir`` to ``target_dir``, moving any existing target to ``archive_dir``."""
    fs = _get_file_system(spark, target_dir)
    source, target, archive = map(
        spark._jvm.org.apache.hadoop.fs.Path, (source_dir, target_dir, archive_dir)
    )
    fs.mkdirs(target.getParent())
    if (fs.exists(target) and not fs.rename(target, archive)) or not fs.rename(
        source, target
    ):
        raise OSError(f"{source_dir} could not take the place of {target_dir}")


class CommitLog:
    """An append-only log that commits with one rename, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = log_dir
        self._files = _get_file_system(spark, log_dir)
        self._last_read: tuple[int, dict] = (0, {})

    def _document(self, version: int) -> JavaObject:
        return self._path(f"{self._folder}/{version:012d}.json")

    def _newest_number(self, known_version: int) -> int:
        """Probe forward for the latest version, listing the directory only if none is known."""
        if not known_version:
            statuses = self._files.globStatus(self._path(f"{self._folder}/*.json"))
            if statuses:
                known_version = int(
                    statuses[len(statuses) - 1]
                    .getPath()
                    .getName()
                    .removesuffix(".json")
                )
        while self._files.exists(self._document(known_version + 1)):
            known_version += 1
        return known_version

    def head(self) -> tuple[int, dict]:
        """Return the latest commit's version and content, or ``(0, {})`` if the log is empty."""
        cached_version, document = self._last_read
        version = self._newest_number(cached_version)
        if version != cached_version:
            with closing(self._files.open(self._document(version))) as stream:
                document = json.loads(bytes(stream.readAllBytes()))
            self._last_read = (version, document)
        return version, document

    def append(self, update_fn: Callable[[dict], dict]) -> None:
        """Apply ``update_fn`` to the latest document and commit the result as the next version."""
        with _APPEND_LOCK:
            version, document = self.head()
            content = json.dumps(update_fn(document)).encode()
            temp_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
            with closing(self._files.create(temp_path, False)) as stream:
                stream.write(content)
            commit_path = self._document(version + 1)
            if self._files.exists(commit_path) or not self._files.rename(
                temp_path, commit_path
            ):
                raise ConcurrentCommitError(
                    f"{commit_path} was published by another process"
                )
