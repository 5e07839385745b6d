"""The three batch jobs: consolidate a month's logs, compute ratings, and build recommendations.

Each takes a name and a root directory, writes its output under that root, and returns its metrics.
"""

import logging
import re
from collections.abc import Sequence
from math import ceil
from time import monotonic

from pyspark.sql import functions as F

from tastemill.functions.events import with_flattened_fields
from tastemill.functions.segments import SEGMENT_TYPES, SegmentType, explode_segments
from tastemill.jobs.lists import write_recommendations
from tastemill.jobs.metrics import StageReport
from tastemill.operators.archive import validate_archived_lines
from tastemill.operators.model import ModelSettings
from tastemill.operators.pairs import aggregate_rating_pairs
from tastemill.operators.parsing import (
    parse_events,
    filter_parseable_lines,
    rejection_reason,
)
from tastemill.operators.rating import rate_events
from tastemill.reports.segments import compute_collection_counts
from tastemill.schema import EVENT_FIELDS, PAIR_KEY, SEGMENT_KEY
from tastemill.session import run_concurrently
from tastemill.sources.files import generate_unique_name
from tastemill.sources.logs import RATED_SUFFIX, LogRoot
from tastemill.sources.tables import write_table
from tastemill.sources.workspace import observe_metrics, scratch_table

logger = logging.getLogger(__name__)

CONSOLIDATE, RATE, RECOMMEND = STAGES = ("consolidate", "rate", "recommend")


class UnreadableLogError(ValueError):
    """Raised in strict mode when a line cannot be parsed as an event."""


def consolidate_month(root: LogRoot, month: str) -> StageReport:
    """Consolidate all lines of a month's raw files, unchanged, into the log ``YYMM.log``.

    The scan combines small files and splits large ones, balancing partitions without a shuffle.
    """
    start_time = monotonic()
    lines_df, observation = observe_metrics(
        root.read_raw_month(month), lines=F.count("*")
    )
    root.write_log(month, lines_df)
    return _finish_stage(
        start_time,
        CONSOLIDATE,
        month,
        observation.get["lines"],
        observation.get["lines"],
    )


def rate_log(root: LogRoot, name: str, *, strict: bool = False) -> StageReport:
    """Rate the valid events in ``<name>.log`` and write them to ``<name>ratings.log``.

    Malformed lines go to the quarantine table. With ``strict``, any malformed line raises
    ``UnreadableLogError`` instead, before any output is overwritten.
    """
    start_time = monotonic()
    is_malformed = F.col("fault").isNotNull()
    is_valid = rejection_reason().isNull()
    parsed_df, observation = observe_metrics(
        parse_events(root.read_log(name)),
        lines=F.count("*"),
        unreadable=F.count("fault"),
        valid=F.count_if(is_valid),
    )
    malformed_text = F.when(is_malformed, F.col("line_text"))
    filtered_df = parsed_df.filter(is_malformed | is_valid).withColumn(
        "line_text", malformed_text
    )
    with scratch_table(filtered_df) as parsed_df:
        counts = observation.get
        rejected_df = parsed_df.filter(is_malformed).selectExpr(
            "fault AS reason", "line_text"
        )
        if strict and counts["unreadable"]:
            raise UnreadableLogError(
                f"{counts['unreadable']} unreadable lines in {name}, such as {rejected_df.first()}"
            )
        write_table(rejected_df, root.quarantine_path(name))
        root.write_rated_log(
            name + RATED_SUFFIX, rate_events(filter_parseable_lines(parsed_df))
        )
    return _finish_stage(
        start_time,
        RATE,
        name,
        counts["lines"],
        counts["valid"],
        rows_quarantined=counts["unreadable"],
    )


def build_collections(
    root: LogRoot,
    name: str,
    *,
    archived: bool = False,
    run_id: str | None = None,
    types: Sequence[SegmentType] = SEGMENT_TYPES,
    settings: ModelSettings = ModelSettings(),
) -> StageReport:
    """Build recommendations from the rated ``<name>.log`` and append them to the four collections.

    The log is read once. The collections for ``types`` are then fitted, scored and written
    concurrently, and timed separately. The rated events stay available as the view ``events_view``.
    Passing the ``run_id`` of an interrupted attempt resumes that run instead of adding another.
    An ``archived`` log is read as ISO-8859-1, and its invalid lines go to the quarantine table.
    """
    start_time = monotonic()
    store, run_id = root.collections(), run_id or generate_unique_name()
    if archived:
        lines_df = validate_archived_lines(root.read_archived_log(name))
    else:
        lines_df = root.read_rated_log(name).selectExpr(
            "*", "string(NULL) reason", "reason line_text"
        )
    lines_df.filter("reason IS NULL").select(*EVENT_FIELDS).createOrReplaceTempView(
        events_view(name)
    )
    segment_columns = (
        segment_type.column for segment_type in types if segment_type.column
    )
    lines_df, observation = observe_metrics(
        with_flattened_fields(lines_df).select(
            *PAIR_KEY, "rating", *segment_columns, "reason", "line_text"
        ),
        events=F.count_if(F.isnull("reason")),
        rejected=F.count("reason"),
    )

    def build_collection(segment_type: SegmentType) -> dict:
        collection_start_time = monotonic()
        pairs_df = aggregate_rating_pairs(
            explode_segments(lines_df.filter("reason IS NULL"), [segment_type]),
            SEGMENT_KEY,
        )
        model = write_recommendations(pairs_df, store, run_id, settings)
        elapsed_ms = _elapsed_ms(collection_start_time)
        counts = compute_collection_counts(
            model.vectors(), [segment_type], F.lit(input_counts["events"])
        ).first()
        return {**counts.asDict(), "elapsed_ms": elapsed_ms}

    with scratch_table(lines_df) as lines_df:
        input_counts = observation.get
        if archived:
            rejected_df = lines_df.filter("reason IS NOT NULL").select(
                "reason", "line_text"
            )
            write_table(rejected_df, root.quarantine_path(name))
        collections = run_concurrently(root.spark, build_collection, types)
    rows_out = sum(collection["documents"] for collection in collections)
    details = {"rows_quarantined": input_counts["rejected"], "collections": collections}
    return _finish_stage(
        start_time, RECOMMEND, name, input_counts["events"], rows_out, **details
    )


def events_view(name: str) -> str:
    """Return the temporary view name for the rated log ``name``, such as ``events_2411ratings``."""
    return "events_" + re.sub(r"\W", "_", name, flags=re.ASCII)


def _elapsed_ms(start_time: float) -> int:
    return ceil(1000 * (monotonic() - start_time))


def _finish_stage(
    start_time: float, stage: str, name: str, rows_in: int, rows_out: int, **details
) -> StageReport:
    report = StageReport(
        stage, name, rows_in, rows_out, _elapsed_ms(start_time), **details
    )
    logger.info("%s", report)
    return report
