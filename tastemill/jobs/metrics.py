"""Stage metrics, stored under ``<root>/run_metrics`` as one small JSON file per stage."""

import json
import re
from dataclasses import asdict, dataclass, field
from posixpath import join

from pyspark.sql import DataFrame

from tastemill.functions.times import utc_now
from tastemill.sources import files
from tastemill.sources.logs import LogRoot
from tastemill.sources.tables import append_table

_REPORT_SCHEMA = (
    "run_id string, stage string, log_name string, rows_in bigint, rows_out bigint, "
    "rows_quarantined bigint, elapsed_ms bigint, collections array<struct<segment_type: string, "
    "segments: bigint, rows_used: bigint, rows_left_out: bigint, documents: bigint, "
    "list_entries: bigint, elapsed_ms: bigint>>"
)


@dataclass(frozen=True)
class StageReport:
    """Row counts and elapsed time for a completed stage."""

    stage: str
    log_name: str
    rows_in: int
    rows_out: int
    elapsed_ms: int
    rows_quarantined: int = 0
    collections: list[dict] = field(default_factory=list)


class RunLedger:
    """Tracks the completed stages of every run under a root. A month's runs are numbered from 1."""

    def __init__(self, root: LogRoot) -> None:
        self._spark = root.spark
        self._path = join(root.path, "run_metrics")

    def record(self, run_id: str, report: StageReport) -> None:
        """Record a completed stage of a run."""
        report_json = json.dumps({"run_id": run_id, **asdict(report)})
        files.create_text(
            self._spark, join(self._path, f"{run_id}.{report.stage}.json"), report_json
        )

    def latest_run(self, month: str) -> tuple[int, set[str]]:
        """Return a month's latest run number (0 if none) and that run's completed stages."""
        file_names = files.list_children(self._spark, self._path)
        matches = (
            re.fullmatch(rf"{month}-(\d+)\.(\w+)\.json", name) for name in file_names
        )
        completed = [(int(match[1]), match[2]) for match in matches if match]
        latest = max((run_number for run_number, _ in completed), default=0)
        return latest, {
            stage for run_number, stage in completed if run_number == latest
        }

    def read(self) -> DataFrame:
        """Read all stage reports into a DataFrame."""
        return self._spark.read.json(self._path, _REPORT_SCHEMA)


def format_run_id(month: str, run_number: int) -> str:
    """Return the id of a month's run, such as ``2411-0003``."""
    return f"{month}-{run_number:04d}"


def append_report(report: DataFrame, path: str) -> DataFrame:
    """Append a timestamped report to the table at ``path``, and return the stored report."""
    write_id = append_table(report.withColumn("reported_at", utc_now()), path)
    reader = report.sparkSession.read.schema(report.schema)
    return reader.parquet(join(path, f"write_id={write_id}"))
