"""Scratch and versioned directories on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, matching the file paths Spark reports."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create an empty directory, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling staging path and rename it to ``path`` on success.

    ``path`` must not already exist.
    """
    staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    yield staging_path
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"{staging_path} could not become {path}")


def get_shared_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="pixelmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/pixelmill-{purpose}-{uuid.uuid4().hex}"


class Scratch:
    """Shared temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self.path = new_shared_path(spark, "scratch")
        create_folder(spark, self.path)
        self._files, self._made = _resolve(spark, self.path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._made, True)


def iter_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield all version directories under ``root``, complete or not, newest first."""
    fs, pattern = _resolve(spark, f"{root}/*")
    for status in reversed(
        fs.globStatus(pattern) or []
    ):  # Hadoop sorts matches by name
        yield status.getPath().toString()


def is_complete(spark: SparkSession, version_dir: str) -> bool:
    """Return whether a version directory has a completion marker."""
    return exists(spark, f"{version_dir}/{COMPLETE_MARKER}")


def version_number(version_dir: str) -> int:
    """Parse a directory's version number, which equals the number of earlier complete versions."""
    return int(version_dir.rpartition("/")[2].partition("-")[0])


def iter_complete_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Lazily yield the complete version directories under ``root``, newest first."""
    return (path for path in iter_versions(spark, root) if is_complete(spark, path))


def get_latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the latest complete version directory under ``root``, if any."""
    return next(iter_complete_versions(spark, root), None)


@contextmanager
def new_version(spark: SparkSession, root: str, tag: str) -> Iterator[str]:
    """Yield the directory for the next version and mark it complete on success.

    An interrupted write leaves an unmarked directory that readers ignore, so a restart never
    overwrites or cleans up anything. Concurrent writers are not supported.
    """
    latest_dir = get_latest_version(spark, root)
    next_version = version_number(latest_dir) + 1 if latest_dir else 0
    version_dir = f"{root}/{next_version:09d}-{uuid.uuid4().hex[:8]}-{tag}"
    yield version_dir
    create_file(spark, f"{version_dir}/{COMPLETE_MARKER}")


def _resolve(spark, path):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
