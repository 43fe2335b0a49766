"""Directory helpers for any Hadoop-compatible file system.

Stored output is never overwritten or deleted. A rewrite creates a new version in the next ``edition=N``
directory, and is committed once Spark writes the ``_SUCCESS`` marker there.
"""

from __future__ import annotations

from itertools import count, takewhile
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that force a version's _SUCCESS marker, in case the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_PREFIX = "edition="


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def uri_to_path(uri: str) -> str:
    """Decode a URI from the catalog or ``DataFrame.inputFiles`` into a path that Spark readers accept."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._file_system, self._location = _get_fs_and_path(
            spark, f"{parent}/{label}-{uuid4().hex}"
        )
        if self._file_system.exists(self._location) or not self._file_system.mkdirs(
            self._location
        ):
            raise OSError(f"cannot make the new folder {self._location}")
        self._file_system.deleteOnExit(self._location)
        self.path = self._file_system.makeQualified(self._location).toString()

    def discard(self) -> None:
        """Delete the temporary directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted suffixes of entry names that start with ``prefix``; empty if ``folder`` does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def version_path(root: str, edition: int) -> str:
    """Return the directory path of a version."""
    return f"{root}/{_VERSION_PREFIX}{edition}"


def get_next_version(spark: SparkSession, root: str) -> int:
    """Return one more than the highest version number in ``root``, committed or not."""
    return 1 + max(map(int, suffixes(spark, root, _VERSION_PREFIX)), default=0)


def list_versions_after(spark: SparkSession, root: str, known: int) -> list[int]:
    """Return the versions after ``known``, committed or not, oldest first.

    Version numbers are consecutive, so a directory listing is needed only if ``known`` is 0 or has been deleted.
    """
    if known and exists(spark, version_path(root, known)):
        return list(
            takewhile(
                lambda edition: exists(spark, version_path(root, edition)),
                count(known + 1),
            )
        )
    return sorted(
        edition
        for edition in map(int, suffixes(spark, root, _VERSION_PREFIX))
        if edition > known
    )


def is_version_committed(spark: SparkSession, root: str, edition: int) -> bool:
    """Check whether a version has a ``_SUCCESS`` marker."""
    return exists(spark, f"{version_path(root, edition)}/_SUCCESS")


def list_committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Return all committed versions, oldest first."""
    return [
        edition
        for edition in list_versions_after(spark, root, 0)
        if is_version_committed(spark, root, edition)
    ]
