"""Helpers for running kernels in Spark tasks: bounded batches, per-worker state and file I/O."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from posixpath import join, split
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm.kernels.words import BATCH_BYTES, split_batch_by_bytes

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a record batch to its output columns, keyed by name.
Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_texts(
    df: DataFrame, kernel: Kernel, schema_ddl: str, text_col: str = "text"
) -> DataFrame:
    """Apply ``kernel`` to batches holding a few megabytes of ``text_col`` each.

    Columns in ``schema_ddl`` that the kernel does not return are copied from ``df``.
    Also sets the session's Arrow batch limit to that size unless it is already configured. With
    Spark's 64 MB default, each task would hold several times that amount off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    schema = arrow_schema(schema_ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch, text_col):
                outputs = kernel(chunk)
                arrays = [
                    outputs[name] if name in outputs else chunk[name]
                    for name in schema.names
                ]
                yield pa.record_batch(arrays, schema=schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, schema_ddl)


class WorkerLocal[State]:
    """State that is initialized once per Python worker and reused across tasks.

    ``factory`` is broadcast with everything it references, so those objects must have bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], State]) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            _CloudpickleWrapper(_LazyState(factory))
        )

    def get(self) -> State:
        """Return this worker's state, initializing it on first use."""
        return self._broadcast.value.state

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no DataFrame still depends on it."""
        self._broadcast.destroy()


class _LazyState:
    def __init__(self, factory: Callable[[], Any]) -> None:
        self._build = factory

    @cached_property
    def state(self) -> Any:
        return self._build()


class _CloudpickleWrapper:
    """Wrapper that serializes a broadcast value with cloudpickle.

    Broadcasts use plain pickle, which serializes classes and functions by reference, not by value.
    """

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the ``uri`` and ``length`` of matching files without opening them.

    Files are distributed across tasks by size.
    """
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files = reader.load(directory, pathGlobFilter=pattern)
    return files.selectExpr("_metadata.file_path AS uri", "length")


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI from Spark, which leaves non-ASCII unescaped."""
    return FileSystem.from_uri(quote(uri, safe=":/%@"))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that tasks can be retried safely."""
    fs, path = resolve_uri(uri)
    parent_dir = split(path)[0]
    fs.create_dir(parent_dir)
    temp_path = join(parent_dir, f"_draft-{uuid4().hex}")
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
