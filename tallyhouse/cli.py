"""Command-line interface. Also runs under spark-submit, which then selects the cluster."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.ingest.sources import SOURCES
from tallyhouse.maintenance.current_transactions import CurrentTransactions
from tallyhouse.plans.build import Build, DataTestMode, ModelResult, ModelStatus
from tallyhouse.plans.incremental import IncrementalBuild
from tallyhouse.plans.refresh import ingest_all, refresh
from tallyhouse.plans.reporting import publish_reports
from tallyhouse.plans.selection import select
from tallyhouse.session import start_session
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources import legacy
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.plan_sheet import read_plan_csv
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.storage.files import Location
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.landing import LedgerLanding
from tallyhouse.streaming.sensors import (
    HourlyStatistics,
    MotionSessions,
    DeduplicatedReports,
)
from tallyhouse.streaming.transactions import (
    AccountBalances,
    LatestTransactions,
    PlanOverruns,
)

STREAM_JOBS = {
    "latest-transactions": LatestTransactions,
    "account-balances": AccountBalances,
    "plan-overruns": PlanOverruns,
    "sensor-reports": DeduplicatedReports,
    "sensor-hourly": HourlyStatistics,
    "motion-sessions": MotionSessions,
    "ledger-landing": LedgerLanding,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a source, a model or a blocking test failed."""
    parser = _parser()
    options = parser.parse_args(argv)
    if (
        options.command == "stream"
        and options.job == "plan-overruns"
        and not options.data_dir
    ):
        parser.error("plan-overruns needs --data-dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return options.run(SparkSession.getActiveSession() or start_session(), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest all sources, then build and test every table."""
    result = refresh(_create_build(spark, options))
    return max(
        _report_outcomes(result.outcomes, options.tests),
        int(bool(result.failed_sources)),
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build silver and gold tables from the existing bronze data."""
    return _report_outcomes(
        _create_build(spark, options).run(options.select), options.tests
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the recurring reports for an incrementally refreshed warehouse."""
    as_of_month = options.as_of.replace(day=1)
    publish_reports(spark, options.warehouse_dir, options.as_of, as_of_month).show(
        truncate=False
    )
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest captured responses into bronze."""
    warehouse = Warehouse.open(spark, options.warehouse_dir or options.data_dir)
    sources = [SOURCES[name] for name in options.source]
    return int(
        bool(ingest_all(DataFolder(spark, options.data_dir), warehouse, sources))
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy one source's flat directory of legacy files into bronze."""
    legacy.migrate(
        options.legacy_dir, options.source, Warehouse.open(spark, options.warehouse_dir)
    )
    return 0


def _merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Upsert a batch of bronze transactions into the current transactions table."""
    batch_df = Location(spark, options.batch).read(TRANSACTIONS.stored)
    CurrentTransactions(Location(spark, options.table_dir)).merge(batch_df)
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job that updates a table as bronze files arrive in a directory."""
    job_class = STREAM_JOBS[options.job]
    job_location = Location(spark, options.job_dir)
    if job_class is PlanOverruns:
        job = PlanOverruns(
            job_location, Snapshot.open(spark, options.data_dir, options.warehouse_dir)
        )
    else:
        job = job_class(job_location)
    input_stream = job.arrivals(options.inbox, options.files_per_batch)
    if options.every is None:
        job.catch_up(input_stream)
    else:
        job.start(input_stream, options.every)
        spark.streams.awaitAnyTermination()
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query, and show or save its result."""
    query = QUERIES[options.name]
    query_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(query)
    }
    result_df = query(spark, options.data_dir, **query_kwargs)
    if options.output is None:
        result_df.show(options.rows, truncate=40)
    else:
        result_df.write.parquet(options.output)
    return 0


def _create_build(spark: SparkSession, options: argparse.Namespace) -> Build:
    warehouse_dir = options.warehouse_dir or options.data_dir
    build_class = IncrementalBuild if options.incremental else Build
    build = build_class.open(
        spark, options.data_dir, warehouse_dir, options.as_of, options.tests
    )
    if options.plan_csv is None:
        return build
    year = options.plan_year or options.as_of.year
    return replace(build, plan_sheet=read_plan_csv(spark, options.plan_csv, year))


def _report_outcomes(results: dict[str, ModelResult], test_mode: DataTestMode) -> int:
    for name, result in results.items():
        failures = ", ".join(f"{test}: {n}" for test, n in result.failures.items() if n)
        row_count_text = (
            "" if result.row_count is None else f"{result.row_count:,} rows"
        )
        details = f"blocked by {result.blocked_by}" if result.blocked_by else failures
        print(f"{name:<26}{result.status:<13}{row_count_text:>20}  {details}".rstrip())
    allowed_statuses = (
        {ModelStatus.OK}
        if test_mode is DataTestMode.BLOCK
        else {ModelStatus.OK, ModelStatus.TEST_FAILED}
    )
    return int(
        any(result.status not in allowed_statuses for result in results.values())
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable[..., int]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_build_options(add_command("refresh", _refresh))

    build_parser = add_command("build", _build)
    _add_build_options(build_parser)
    build_parser.add_argument(
        "--select",
        nargs="+",
        type=_validate_selector,
        default=["*"],
        help="like gold_*, +gold_income (with what it needs) or silver_payees+ (and what needs it)",
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument("warehouse_dir")
    _add_as_of_option(report_parser)

    ingest_parser = add_command("ingest", _ingest)
    _add_directory_options(ingest_parser)
    ingest_parser.add_argument(
        "--source", nargs="+", choices=SOURCES, default=list(SOURCES)
    )

    migrate_parser = add_command("migrate", _migrate)
    migrate_parser.add_argument("source", choices=SOURCES)
    migrate_parser.add_argument("legacy_dir")
    migrate_parser.add_argument("warehouse_dir")

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument(
        "batch", help="a Parquet file or folder of bronze transactions"
    )
    merge_parser.add_argument("table_dir")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "job_dir", help="where the job keeps its progress and its tables"
    )
    stream_parser.add_argument(
        "--every", help="keep running, like '1 minute' (default: catch up and end)"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--data-dir", help="the plan and the dimensions, for plan-overruns"
    )
    stream_parser.add_argument(
        "--warehouse-dir", help="where newer ones of those have been loaded"
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query in QUERIES.items():
        summary = query.__doc__.splitlines()[0]
        _add_query_options(
            query_subparsers.add_parser(name, help=summary, description=query.__doc__),
            query,
        )
    return parser


def _add_directory_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir")
    parser.add_argument(
        "--warehouse-dir", help="where to write (default: the data folder)"
    )


def _add_as_of_option(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    _add_directory_options(parser)
    _add_as_of_option(parser)
    parser.add_argument(
        "--incremental", action="store_true", help="process only what is new"
    )
    parser.add_argument(
        "--tests",
        type=DataTestMode,
        choices=list(DataTestMode),
        default=DataTestMode.BLOCK,
    )
    parser.add_argument("--plan-csv", help="take the plan sheet from this CSV")
    parser.add_argument(
        "--plan-year", type=int, help="the CSV's year (default: the as-of year)"
    )


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add a CLI option for each query parameter, inferring its type from the default value."""
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to show otherwise"
    )
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    for param in _get_query_parameters(query):
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=converters.get(type(param.default), str),
            nargs="+" if isinstance(param.default, tuple) else None,
            default=param.default,
            help="default: %(default)s",
        )


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and the data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _validate_selector(text: str) -> str:
    try:
        select([text])
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return text


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
