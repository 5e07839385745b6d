"""Base class and helpers for running streaming jobs and locating their checkpoints and tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemill.operators.ordering import max_row_per_group

STREAM = "stream"

# Without a watermark, state never expires, so store it on disk instead of the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Transform ``source`` and return a writer configured with the job's sink."""

    def start(self, source: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        writer = self._writer(source).option(
            "checkpointLocation", self._path("progress")
        )
        with _default_state_store_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(source, availableNow=True).awaitTermination()
        return self.read()

    def _path(self, name: str) -> str:
        return join(self.folder, name)


def keep_latest_batch(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``MergeTable`` combiner that keeps the row with the highest ``batch_id`` per key."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "batch_id")]
        return max_row_per_group(df, keys, ["batch_id", *value_cols])

    return combine


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
