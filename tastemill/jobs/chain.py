"""Monthly pipeline from raw logs to stored recommendations, resumable at stage boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.events import with_flattened_fields
from tastemill.functions.segments import explode_segments
from tastemill.jobs import stages
from tastemill.jobs.metrics import RunLedger, StageReport, format_run_id
from tastemill.jobs.stages import CONSOLIDATE, RATE, RECOMMEND, STAGES
from tastemill.operators.model import ModelSettings
from tastemill.schema import LIST_KEY, MONTH_KEY
from tastemill.session import run_concurrently
from tastemill.sources.logs import RATED_SUFFIX, LogRoot, check_month

ALL = "all"


def run_month(
    root: LogRoot,
    month: str,
    stage: str = ALL,
    *,
    strict: bool = False,
    settings: ModelSettings = ModelSettings(),
) -> list[StageReport]:
    """Run one stage or ``all`` three for a month, and return a report for each executed stage.

    If the month's latest run stopped before completing the requested stages, it is resumed:
    completed stages are skipped and documents already stored are not written again. Otherwise a
    new run starts.
    """
    check_month(month)
    if stage not in (*STAGES, ALL):
        raise ValueError(
            f"unknown stage {stage!r}; choose from {', '.join(STAGES)} or {ALL}"
        )
    requested = STAGES if stage == ALL else (stage,)
    ledger = RunLedger(root)
    run_number, completed = ledger.latest_run(month)
    pending = [name for name in requested if name not in completed]
    if not (
        completed and pending and completed <= set(STAGES[: STAGES.index(pending[0])])
    ):
        run_number = run_number + 1
        pending = list(requested)

    run_id = format_run_id(month, run_number)
    jobs = {
        CONSOLIDATE: lambda: stages.consolidate_month(root, month),
        RATE: lambda: stages.rate_log(root, month, strict=strict),
        RECOMMEND: lambda: stages.build_collections(
            root, month + RATED_SUFFIX, run_id=run_id, settings=settings
        ),
    }
    reports = []
    for name in pending:
        reports.append(jobs[name]())
        ledger.record(run_id, reports[-1])
    return reports


def run_months(
    root: LogRoot, months: Sequence[str], stage: str = ALL, **options
) -> list[StageReport]:
    """Call ``run_month`` for several months concurrently."""
    for month in months:
        check_month(month)
    monthly_reports = run_concurrently(
        root.spark,
        lambda month: run_month(root, month, stage, **options),
        dict.fromkeys(months),
    )
    return [report for reports in monthly_reports for report in reports]


def read_latest_recommendations(root: LogRoot, months: Sequence[str]) -> DataFrame:
    """Read recommendations from each month's latest run, with input rating counts and sums."""
    ledger = RunLedger(root)
    run_ids = [format_run_id(month, ledger.latest_run(month)[0]) for month in months]
    documents = (
        root.collections()
        .read_runs(run_ids)
        .select(
            F.substring_index("run_id", "-", 1).alias("log_month"),
            *LIST_KEY,
            F.size("recommendations").alias("list_size"),
            "recommendations",
        )
    )
    return (
        explode_segments(with_flattened_fields(root.read_rated_months(months)))
        .groupBy(*MONTH_KEY, *LIST_KEY)
        .agg(F.count("*").alias("rating_rows"), F.sum("rating").alias("rating_sum"))
        .join(documents, [*MONTH_KEY, *LIST_KEY])
    )
