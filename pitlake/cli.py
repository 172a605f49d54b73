"""The ``pitlake`` CLI: load a lake, maintain its tables, and run reports and streams."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import pitlake
from pitlake.lake import Lake
from pitlake.plans.backfill import backfill_batch
from pitlake.plans.club_loads import load_deliveries
from pitlake.plans.erasure import ErasureIncomplete, erase_from_lake
from pitlake.plans.ingest import WEEKLY_EXPORT
from pitlake.plans.runs import apply_in_order
from pitlake.plans.weekly import export_raw_files, land_exports, run_weekly, weekly_jobs
from pitlake.quality.stored import CHECKS, audit_lake, check_lake
from pitlake.scratch import scratch_scope
from pitlake.session import start_session
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import FEEDS, Format
from pitlake.tables import maintenance
from pitlake.tables.versioned import VersionedTable

Report = Callable[[SparkSession, str], DataFrame]

MAX_DISPLAY_ROWS = 100
_REPORT_PACKAGES = ("plans", "quality", "analytics", "streaming", "models")


def discover_reports() -> dict[str, Report]:
    """Find public functions in the report packages that take ``(spark, sf_dir, ...)``."""
    packages = [import_module(f"pitlake.{name}") for name in _REPORT_PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def land(spark: SparkSession, options: Namespace) -> None:
    """Write new batches from the exported tables to the lake's dated raw folders."""
    landed = land_exports(Lake(spark, options.lake), Exports(spark, options.exports))
    for feed, file_dates in landed.items():
        print(feed, *file_dates)


def export(spark: SparkSession, options: Namespace) -> None:
    """Append the lake's new raw batches to the exported tables that reports and streams read."""
    exported = export_raw_files(
        Lake(spark, options.lake), Exports(spark, options.exports)
    )
    for feed, file_dates in exported.items():
        print(feed, *file_dates)


def schema(spark: SparkSession, options: Namespace) -> None:
    """Print the inferred schema of a JSON delivery, including undeclared fields."""
    Lake(spark, options.lake).raw.read_inferred(
        FEEDS[options.feed], options.date
    ).printSchema()


def weekly(spark: SparkSession, options: Namespace) -> None:
    """Run the weekly pipeline from raw files to standings, skipping completed jobs."""
    run_log = run_weekly(
        spark, options.lake, options.source, options.dates, options.name
    )
    _show(run_log.orderBy(run_log.logged_at.desc(), "file_date", "job"))


def rerun(spark: SparkSession, options: Namespace) -> None:
    """Rerun a job's latest batch; batches superseded by a later one are rejected."""
    job = next(job for job in weekly_jobs(options.source) if job.name == options.job)
    apply_in_order(Lake(spark, options.lake, options.name), job, options.date)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a missed batch without overwriting later ones, and list the tables that changed."""
    print(*backfill_batch(spark, options.lake, options.date, options.source), sep="\n")


def clubs(spark: SparkSession, options: Namespace) -> None:
    """Load the club deliveries for a date, and show any that were not loaded."""
    lake = Lake(spark, options.lake)
    load_deliveries(
        lake, Exports(spark, options.exports).table("landed_files"), options.date
    )
    delivery_log = lake.table("club_deliveries").read()
    _show(
        delivery_log.filter(
            (delivery_log.file_date == options.date) & (delivery_log.status != "loaded")
        )
    )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Process driver erasure requests; fail and list any old files that still contain the data."""
    requests = Exports(spark, options.exports).table("erasure_requests")
    try:
        erase_from_lake(spark, options.lake, requests, options.today)
    except ErasureIncomplete as exc:
        _fail_incomplete_purge(exc.paths)


def check(spark: SparkSession, options: Namespace) -> None:
    """Run a quick data quality check on one of the lake's stored tables."""
    _write_or_show(check_lake(Lake(spark, options.lake), options.check), options.output)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile stored rows against the raw files, and list the races with discrepancies."""
    races = audit_lake(spark, options.lake, options.source)
    _write_or_show(
        races.filter("missing_rows + surplus_rows + doubled_keys > 0"), options.output
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query over the lake's tables, optionally as of a timestamp."""
    Lake(spark, options.lake).create_views(options.as_of)
    _write_or_show(spark.sql(options.query), options.output)


def history(spark: SparkSession, options: Namespace) -> None:
    """Show a table's commits, newest first."""
    _show(
        VersionedTable(spark, options.table)
        .history()
        .orderBy("version", ascending=False)
    )


def restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a table to an earlier version, as a new commit."""
    VersionedTable(spark, options.table).restore(options.version)


def rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back a table's batch for a date and all later changes, as a new commit."""
    VersionedTable(spark, options.table).roll_back(str(options.date))


def convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a plain Parquet folder to a versioned table."""
    VersionedTable.convert_folder(spark, options.table)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's latest version so that it can be read with a plain scan."""
    VersionedTable(spark, options.table).compact()


def vacuum(spark: SparkSession, options: Namespace) -> None:
    """Expire a table's old versions; fail and list any unreferenced files that remain."""
    table = VersionedTable(spark, options.table)
    if remaining_paths := maintenance.vacuum(
        table, timedelta(hours=options.retain_hours)
    ).left:
        _fail_incomplete_purge(remaining_paths)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report, check or model over a folder of exports."""
    report_fn = discover_reports()[options.report]
    date_kwargs = (
        {"today": options.today}
        if "today" in inspect.signature(report_fn).parameters
        else {}
    )
    _write_or_show(report_fn(spark, options.exports, **date_kwargs), options.output)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Resume a stream from its folder and process the files exported since its last run."""
    _show(
        discover_reports()[options.stream](
            spark, options.exports, folder=options.folder
        )
    )


def _fail_incomplete_purge(paths: Sequence[str]) -> None:
    print(*paths, sep="\n")
    raise SystemExit(
        f"The purge is incomplete: earlier runs wrote the {len(paths)} unused paths above, so they "
        "were not deleted. Delete them and run this command again."
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitlake", description=pitlake.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every report and say what it returns.")
    report_names = sorted(discover_reports())
    argument_specs = {
        "lake": {"help": "the lake's root folder"},
        "exports": {"help": "the folder of exported tables"},
        "table": {"help": "the table's folder"},
        "folder": {"help": "where the stream keeps its tables and its progress"},
        "date": {"type": date.fromisoformat, "help": "the batch's file date"},
        "dates": {
            "type": date.fromisoformat,
            "nargs": "+",
            "help": "the batches' file dates",
        },
        "version": {"type": int, "help": "as 'history' shows it"},
        "feed": {
            "choices": [name for name in FEEDS if FEEDS[name].format is not Format.CSV]
        },
        "job": {"choices": [job.name for job in weekly_jobs(WEEKLY_EXPORT)]},
        "report": {
            "choices": report_names,
            "metavar": "report",
            "help": "as 'list' shows it",
        },
        "stream": {
            "choices": [name for name in report_names if name.startswith("stream_")]
        },
        "check": {"choices": list(CHECKS)},
        "--today": {
            "type": date.fromisoformat,
            "default": datetime.now(timezone.utc).date(),
            "help": "the day to count as today, by default the real one in UTC",
        },
        "--name": {"default": "racing", "help": "prefix of the lake's databases"},
        "--source": {"default": WEEKLY_EXPORT, "help": "stamped on loaded rows"},
        "--as-of": {
            "type": _instant,
            "help": "an ISO date and time, by default in UTC",
        },
        "--output": {
            "help": "a new Parquet folder; without it the first rows are printed"
        },
        "--retain-hours": {
            "type": float,
            "default": maintenance.DEFAULT_RETENTION / timedelta(hours=1),
            "help": "how long a version stays readable after the next one was committed",
        },
    }
    usage_by_handler = {
        land: "lake exports",
        export: "lake exports",
        schema: "lake feed date",
        weekly: "lake dates --name --source",
        rerun: "lake job date --name --source",
        backfill: "lake date --source",
        clubs: "lake exports date",
        erase: "lake exports --today",
        check: "lake check --output",
        audit: "lake --source --output",
        sql: "lake query --as-of --output",
        history: "table",
        restore: "table version",
        rollback: "table date",
        convert: "table",
        compact: "table",
        vacuum: "table --retain-hours",
        report: "report exports --today --output",
        stream: "stream exports folder",
    }
    for handler, usage in usage_by_handler.items():
        subparser = subparsers.add_parser(handler.__name__, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        for argument in usage.split():
            subparser.add_argument(argument, **argument_specs.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster settings come from ``spark-submit`` or Spark's defaults file."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in sorted(discover_reports().items()):
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    with scratch_scope(spark):
        options.action(spark, options)
