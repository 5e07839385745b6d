"""Directory and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from posixpath import join, split
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

STAGING_DIR = "_staging"
SUPERSEDED_DIR = "_superseded"


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark formats it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_descendants(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the relative paths of non-hidden entries exactly ``depth`` levels below ``folder``."""
    paths = [""]
    for _ in range(depth):
        paths = [
            join(path, name)
            for path in paths
            for name in list_children(spark, join(folder, path))
        ]
    return paths


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if ``path`` already exists."""
    temp_path = join(split(path)[0], f"_draft-{generate_unique_name()}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _move(spark, temp_path, path)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging path under ``parent`` and delete it on exit."""
    path = join(parent, STAGING_DIR, generate_unique_name())
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move ``staged`` to ``path``, archiving existing data in a sibling ``_superseded`` directory."""
    if exists(spark, path):
        parent, name = split(path)
        _move(spark, path, join(parent, SUPERSEDED_DIR, name, generate_unique_name()))
    _move(spark, staged, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the block succeeds."""
    path = path.rstrip("/")
    with staging(spark, split(path)[0]) as staging_path:
        yield staging_path
        publish(spark, staging_path, path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
