"""Keyed Parquet tables with incremental, exactly-once batch merges.

A table is a directory of immutable parts and versioned manifests. The latest manifest lists each
partition's parts and the batches applied so far. A merge writes its part before committing the
manifest, so a failure in between leaves the table unchanged. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Mapping
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.sources import files
from tastemill.sources.tables import empty_table
from tastemill.sources.workspace import checkpoint_with_metrics, observe_metrics

DEFAULT_PARTITION = 0

# Maps each partition ID to its parts, oldest first. Each part has a name and a batch count.
_PartitionMap = Mapping[str, list[dict]]


class MergeTable:
    """A table that uses ``combine`` to reduce rows with the same key to a single row.

    ``combine`` takes and returns a DataFrame matching ``schema``. It must be associative and
    commutative, like sum, min and max, so that partial aggregation does not affect the result.
    ``partition`` maps each row to one of a bounded set of integer IDs. A merge reads and writes
    only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._parts = join(path, "parts")
        self._manifests = join(path, "manifests")
        self._schema = schema
        self._combine = combine
        self._partition = (
            F.lit(DEFAULT_PARTITION) if partition is None else partition
        ).cast("string")
        self._manifest = {"version": 0, "applied": {}, "partitions": {}}
        if manifest_names := files.list_children(spark, self._manifests):
            self._manifest = json.loads(
                files.read_text(spark, join(self._manifests, manifest_names[-1]))
            )

    @property
    def version(self) -> int:
        """The table version, incremented on each commit."""
        return self._manifest["version"]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the snapshot that this instance opened or last committed.

        ``among`` is an optional key filter. It holds a subset of the key columns, which must
        include those that determine the partition. Only its partitions are scanned, and only
        matching rows are combined.
        """
        partitions = self._manifest["partitions"]
        if among is None or not partitions:
            df = self._scan(partitions)
        else:
            among, observation = observe_metrics(
                among, partitions=F.collect_set(self._partition)
            )
            among = broadcast_if_small(among)
            partitions = {
                partition_id: partitions.get(partition_id, [])
                for partition_id in observation.get["partitions"]
            }
            df = lookup(self._scan(partitions), among, among.columns, "left_semi")
        part_names = {part["name"] for parts in partitions.values() for part in parts}
        return self._combine(df) if len(part_names) > 1 else df

    def contains(self, source: str, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch from ``source`` has been merged."""
        return self._manifest["applied"].get(source, -1) >= batch_id

    def merge_batch(self, changes: DataFrame, source: str, batch_id: int) -> None:
        """Merge the next batch from ``source``, skipping it if it has already been applied."""
        if not self.contains(source, batch_id):
            self._add(changes, source, batch_id)

    def merge(self, changes: DataFrame, source: str, digest: str = "") -> None:
        """Merge ``changes``, unless ``source`` was last merged with the same ``digest``."""
        if self._manifest["applied"].get(source) != digest:
            self._add(changes, source, digest)

    def replace(self, partition_id: int, df: DataFrame, digest: str) -> None:
        """Overwrite a partition with ``df``, unless its last overwrite had the same ``digest``."""
        source = f"partition {partition_id}"
        if self._manifest["applied"].get(source) != digest:
            self._commit(df, {str(partition_id): []}, {}, source, digest)

    def superseded_parts(self) -> list[str]:
        """List the part directories that are no longer referenced and can be cleaned up."""
        relative_paths = files.list_descendants(self._spark, self._parts, 2)
        stored_paths = {join(self._parts, path) for path in relative_paths}
        return sorted(stored_paths - set(self._paths(self._manifest["partitions"])))

    def _add(self, changes: DataFrame, source: str, source_version: int | str) -> None:
        """Commit ``changes``, compacting a part only once newer parts hold as many batches as it.

        After n batches, a partition has about log2(n) parts and each row has been rewritten at
        most that many times.
        """
        retained, to_compact = {}, {}
        if partitions := self._manifest["partitions"]:
            changes, metrics = checkpoint_with_metrics(
                self._combine(changes), partitions=F.collect_set(self._partition)
            )
            for partition_id in partitions.keys() & metrics["partitions"]:
                retained[partition_id], batch_count = list(partitions[partition_id]), 1
                while (
                    retained[partition_id]
                    and retained[partition_id][-1]["batches"] <= batch_count
                ):
                    batch_count += retained[partition_id].pop()["batches"]
                to_compact[partition_id] = partitions[partition_id][
                    len(retained[partition_id]) :
                ]
        self._commit(changes, retained, to_compact, source, source_version)

    def _commit(
        self,
        changes: DataFrame,
        retained: _PartitionMap,
        to_compact: _PartitionMap,
        source: str,
        source_version: int | str,
    ) -> None:
        part_name = files.generate_unique_name()
        merged_df = self._combine(self._scan(to_compact).unionByName(changes))
        writer = merged_df.withColumn("partition", self._partition).write.partitionBy(
            "partition"
        )
        writer.parquet(join(self._parts, part_name))
        partitions = {**self._manifest["partitions"], **retained}
        for partition_dir in files.list_children(
            self._spark, join(self._parts, part_name)
        ):
            partition_id = partition_dir.removeprefix("partition=")
            batch_count = 1 + sum(
                part["batches"] for part in to_compact.get(partition_id, [])
            )
            partitions[partition_id] = [
                *partitions.get(partition_id, []),
                {"name": part_name, "batches": batch_count},
            ]
        manifest = {
            "version": self.version + 1,
            "applied": {**self._manifest["applied"], source: source_version},
            "partitions": partitions,
        }
        manifest_path = join(self._manifests, f"{manifest['version']:012d}.json")
        files.create_text(self._spark, manifest_path, json.dumps(manifest))
        self._manifest = manifest

    def _paths(self, partitions: _PartitionMap) -> list[str]:
        return [
            join(self._parts, part["name"], f"partition={partition_id}")
            for partition_id, parts in partitions.items()
            for part in parts
        ]

    def _scan(self, partitions: _PartitionMap) -> DataFrame:
        if paths := self._paths(partitions):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_table(self._spark, self._schema)


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return combine
