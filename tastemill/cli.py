"""Command-line interface for the log-processing jobs and predefined queries.

Run it as ``python -m tastemill``, or on a cluster as ``spark-submit tastemill/__main__.py``.
Jobs print one line of JSON per completed stage.
"""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tastemill.functions.segments import SEGMENT_TYPES
from tastemill.jobs import chain, stages
from tastemill.jobs.backfill import Deliveries, backfill
from tastemill.jobs.metrics import StageReport
from tastemill.jobs.transfer import import_archive, import_documents
from tastemill.operators.model import ModelSettings
from tastemill.plans.index import all_queries
from tastemill.session import build_session
from tastemill.sources.logs import LogRoot, is_month
from tastemill.sources.models import load_settings
from tastemill.sources.tables import write_table
from tastemill.streaming.intake import LogIngestion

_SEGMENT_TYPES_BY_NAME = {
    segment_type.name: segment_type for segment_type in SEGMENT_TYPES
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv`` by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except stages.UnreadableLogError as error:
        raise SystemExit(str(error)) from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"not found: {error.getMessageParameters()['path']}"
        ) from error


def _consolidate(options: argparse.Namespace) -> None:
    """Gather a month's raw log files into ROOT/YYMM.log."""
    _print_reports(stages.consolidate_month(_get_log_root(options), options.month))


def _rate(options: argparse.Namespace) -> None:
    """Rate the events of ROOT/NAME.log into ROOT/NAMEratings.log."""
    _print_reports(
        stages.rate_log(_get_log_root(options), options.name, strict=options.strict)
    )


def _recommend(options: argparse.Namespace) -> None:
    """Append top-ten lists from the rated log ROOT/NAME.log to the collections."""
    report = stages.build_collections(
        _get_log_root(options),
        options.name,
        archived=options.archived,
        run_id=options.run_id,
        types=[_SEGMENT_TYPES_BY_NAME[name] for name in dict.fromkeys(options.only)],
        settings=_settings(options),
    )
    _print_reports(report)


def _run(options: argparse.Namespace) -> None:
    """Run a month's stages, going on where its last run stopped."""
    run_kwargs = {"strict": options.strict, "settings": _settings(options)}
    _print_reports(
        *chain.run_months(
            _get_log_root(options), options.months, options.stage, **run_kwargs
        )
    )


def _backfill(options: argparse.Namespace) -> None:
    """Rate every month that has received raw files since its last backfill."""
    root = _get_log_root(options)
    changes = backfill(root, Deliveries.under(root))
    for month, pair_count in sorted(changes.groupBy("log_month").count().collect()):
        print(json.dumps({"log_month": month, "changed_pairs": pair_count}))


def _intake(options: argparse.Namespace) -> None:
    """Parse raw files into ROOT/intake as they land."""
    root = _get_log_root(options)
    job = LogIngestion(root.spark, root.intake_path())
    if options.every:
        job.start(
            root.stream_raw_lines(), processingTime=options.every
        ).awaitTermination()
    else:
        job.catch_up(root.stream_raw_lines())


def _import_archive(options: argparse.Namespace) -> None:
    """Turn a folder of ISO-8859-1 rated logs into a typed table."""
    import_archive(_get_session(), options.archive_dir, options.output_dir)


def _import_documents(options: argparse.Namespace) -> None:
    """Add a folder of COLLECTION.json exports to the collections under ROOT."""
    import_documents(
        _get_session(), options.export_dir, _get_log_root(options).collections()
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, and show or save its result."""
    query = all_queries()[options.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    if options.output_dir and not writes_tables:
        raise SystemExit(
            f"{options.name} keeps no tables of its own; use --save for its result"
        )
    if writes_tables and not options.output_dir:
        raise SystemExit(
            f"{options.name} stores tables; name a lasting folder with --output-dir"
        )
    result = query(
        _get_session(),
        options.data_dir,
        *([options.output_dir] if writes_tables else []),
    )
    if options.save:
        write_table(result, options.save)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tastemill", description="Recommendations from order logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    consolidate_cmd = add_command("consolidate", _consolidate)
    consolidate_cmd.add_argument("month", type=_validate_month, help="such as 2411")
    rate_cmd = add_command("rate", _rate)
    rate_cmd.add_argument("name", help="such as 2411")
    recommend_cmd = add_command("recommend", _recommend)
    recommend_cmd.add_argument("name", help="such as 2411ratings")
    recommend_cmd.add_argument(
        "--archived", action="store_true", help="the log is in ISO-8859-1"
    )
    recommend_cmd.add_argument(
        "--run-id", help="complete this stopped run instead of adding one"
    )
    recommend_cmd.add_argument(
        "--only",
        nargs="+",
        choices=list(_SEGMENT_TYPES_BY_NAME),
        default=list(_SEGMENT_TYPES_BY_NAME),
    )
    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "months", nargs="+", type=_validate_month, metavar="month", help="such as 2411"
    )
    run_cmd.add_argument(
        "--stage", choices=[*stages.STAGES, chain.ALL], default=chain.ALL
    )
    intake_cmd = add_command("intake", _intake)
    intake_cmd.add_argument(
        "--every", help="keep running, and look for files every, say, '5 minutes'"
    )
    backfill_cmd = add_command("backfill", _backfill)
    documents_cmd = add_command("import-documents", _import_documents)
    documents_cmd.add_argument("export_dir")
    for cmd in (
        consolidate_cmd,
        rate_cmd,
        recommend_cmd,
        run_cmd,
        intake_cmd,
        backfill_cmd,
        documents_cmd,
    ):
        cmd.add_argument(
            "root", help="the folder that holds Logs/ and receives the results"
        )
    for cmd in (rate_cmd, run_cmd):
        cmd.add_argument(
            "--strict", action="store_true", help="fail on an unreadable line"
        )
    for cmd in (recommend_cmd, run_cmd):
        cmd.add_argument(
            "--settings", help="a settings file, as tune_model_settings stores it"
        )

    archive_cmd = add_command("import-archive", _import_archive)
    archive_cmd.add_argument("archive_dir")
    archive_cmd.add_argument("output_dir")
    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument("name", choices=list(all_queries()), metavar="name")
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output-dir", help="where the query keeps its own tables between runs"
    )
    query_cmd.add_argument("--save", help="write the result to this Parquet folder")
    add_command("queries", _list_queries)
    return parser


def _validate_month(text: str) -> str:
    if not is_month(text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month written as YYMM")
    return text


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_log_root(options: argparse.Namespace) -> LogRoot:
    return LogRoot(_get_session(), options.root)


def _settings(options: argparse.Namespace) -> ModelSettings:
    return (
        load_settings(_get_session(), options.settings)
        if options.settings
        else ModelSettings()
    )


def _print_reports(*reports: StageReport) -> None:
    for report in reports:
        print(json.dumps(asdict(report)))
