"""Shared scratch directory for intermediate results that must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import join
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemill.sources.files import qualify_path, staging, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = Lock()
_local_folder: str | None = None


def set_local_folder(path: str) -> None:
    """Set the fallback scratch directory for externally created local sessions."""
    global _local_folder
    _local_folder = path


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, to which checkpoints go from now on.

    Where that is unset, a folder given to ``setCheckpointDir`` serves. Failing both, a local
    session uses the named local folder or a part of its warehouse, and a cluster gets an error.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or checkpoint_dir
            or _default_shared_folder(spark)
        )
        if not f"{checkpoint_dir}/".startswith(f"{qualify_path(spark, shared_dir)}/"):
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under ``output_dir``, defaulting to a new scratch subdirectory."""
    return join(
        output_dir
        or join(resolve_shared_folder(spark), f"output-{generate_unique_name()}"),
        name,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and truncate their lineage."""
    resolve_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an ``Observation`` that collects ``metrics`` during their next action."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on exit.

    Unlike a checkpoint, this gives downstream reads column pruning and predicate pushdown.
    """
    spark = rows.sparkSession
    with staging(spark, resolve_shared_folder(spark)) as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def _default_shared_folder(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_folder or join(
        spark.conf.get("spark.sql.warehouse.dir"), "tastemill-scratch"
    )
