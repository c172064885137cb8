"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module
from pprint import pprint

from pyspark.sql import DataFrame, SparkSession

from smeltwork.operators.classify import KeywordRules
from smeltwork.plans import medallion, repairs, updates
from smeltwork.plans.bronze import CUSTOMER_TYPES, ingest_with_quarantine
from smeltwork.plans.validation import ValidationReport, validate_layers
from smeltwork.releases.categories import default_rules
from smeltwork.run import Run
from smeltwork.session import build_session
from smeltwork.sources.csv_files import read_whole_files
from smeltwork.sources.managed import ManagedNamespace
from smeltwork.sources.scratch import temporary_scratch
from smeltwork.sources.tables import Namespace, Storage
from smeltwork.sources.web import make_http_fetcher
from smeltwork.streaming.customers import start_bronze_ingest
from smeltwork.streaming.runner import run_stream_to_completion

_QUERY_PACKAGES = ("plans", "customers", "quality", "releases", "learning", "examples")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if the validation status is `Failed` or an erasure is incomplete."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltwork").setLevel(logging.INFO)
    with temporary_scratch():
        return options.command(build_session(options.master), options) or 0


def _customer_job(spark: SparkSession, options: argparse.Namespace) -> int:
    types = {"text": None, "declared": CUSTOMER_TYPES, "infer": "infer"}[options.types]
    job = (
        medallion.run_incremental
        if options.append
        else partial(medallion.run_daily, types=types)
    )
    namespace = _build_namespace(spark, options)
    result = job(
        options.source,
        namespace,
        _build_run(options),
        resume=options.resume,
        take_over=options.take_over,
    )
    for report in filter(None, result.reports.values()):
        pprint(report, sort_dicts=False)
    return _show_validation(result.validation)


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    return _show_validation(
        validate_layers(
            _build_namespace(spark, options),
            _build_run(options),
            min_rows=options.min_rows,
        )
    )


def _screen(spark: SparkSession, options: argparse.Namespace) -> None:
    quarantine = ingest_with_quarantine(
        read_whole_files(spark, options.source), _build_namespace(spark, options)
    )
    quarantine.groupBy("reason").count().show()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    namespace = _build_namespace(spark, options)
    run_id = _build_run(options).run_id
    run_stream_to_completion(
        spark,
        lambda: start_bronze_ingest(
            options.source, namespace, run_id, every=options.every
        ),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    namespace = _build_namespace(spark, options)
    print("compacted" if namespace.compact(options.table) else "nothing to compact")
    for folder in namespace.retired_folders(options.table):
        print("retired", folder)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    repairs.withdraw_loads(
        _build_namespace(spark, options), options.loads, _build_run(options)
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> int:
    folders_to_purge = repairs.erase_customers(
        _build_namespace(spark, options),
        spark.read.parquet(options.requests),
        _build_run(options),
    )
    for folder in folders_to_purge:
        print("still to clear", folder)
    return 1 if folders_to_purge else 0


def _weekly(spark: SparkSession, options: argparse.Namespace) -> None:
    fetches = spark.read.parquet(options.fetches)
    end_date = _build_run(options).as_of.date()
    reports = updates.run_weekly(
        fetches,
        _load_rules(spark, options),
        _build_namespace(spark, options),
        options.since or end_date,
        end_date,
    )
    reports.orderBy("run_date", "site_id").show(truncate=False)


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> KeywordRules:
    return (
        KeywordRules(spark.read.parquet(options.rules))
        if options.rules
        else default_rules(spark)
    )


def _digest(spark: SparkSession, options: argparse.Namespace) -> None:
    namespace = _build_namespace(spark, options)
    run = _build_run(options)
    if options.fetches:
        sites = None
        fetches = spark.read.parquet(options.fetches)
    else:
        sites = spark.read.parquet(options.sites)
        fetches = updates.fetch_release_pages(
            sites, make_http_fetcher(), namespace, run, options.months
        )
    digest = updates.publish_digest(
        fetches,
        _load_rules(spark, options),
        namespace,
        run.as_of.date(),
        options.months,
    )
    updates.publish_page_counts(fetches, namespace, run.as_of.date(), options.months)
    updates.publish_weekly_summary(
        namespace, run.as_of.date(), options.months, sites, options.report_url
    )
    digest.orderBy("site_id", "section", "rank").show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = _discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [
        import_module(f"smeltwork.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show_validation(report: ValidationReport) -> int:
    report.checks.show(truncate=False)
    return 0 if report.passed else 1


def _build_namespace(spark: SparkSession, options: argparse.Namespace) -> Namespace:
    storage = Storage(options.format, options.file_mib << 20, options.keep_replaced)
    return (ManagedNamespace if options.managed else Namespace)(
        spark, options.namespace, options.location, storage
    )


def _build_run(options: argparse.Namespace) -> Run:
    as_of = options.run_time or datetime.now(UTC)
    as_of = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    return Run(options.run_id or f"run-{as_of:%Y%m%dT%H%M%S}", as_of)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltwork", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_job_parser(
        name: str, command: Callable, description: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--namespace",
            required=True,
            help="catalog namespace of the tables, such as prod",
        )
        sub.add_argument(
            "--location", required=True, help="folder that holds the namespace's tables"
        )
        sub.add_argument("--run-id", help="by default derived from the run time")
        sub.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO time, UTC unless stated; default now",
        )
        sub.add_argument(
            "--format",
            default=Storage.format,
            help="format of the tables that are written",
        )
        sub.add_argument(
            "--managed", action="store_true", help="write managed tables of the catalog"
        )
        sub.add_argument(
            "--file-mib",
            type=int,
            default=Storage.file_bytes >> 20,
            help="target size of data files",
        )
        sub.add_argument(
            "--keep-replaced",
            type=int,
            default=Storage.keep_replaced,
            help="of this run's own copies",
        )
        return sub

    daily = add_job_parser(
        "customers",
        _customer_job,
        "load CSV files through bronze, silver and gold, and validate",
    )
    daily.add_argument("--source", required=True, help="landing folder of CSV files")
    mode = daily.add_mutually_exclusive_group()
    mode.add_argument(
        "--append",
        action="store_true",
        help="add only new files instead of reloading all",
    )
    mode.add_argument(
        "--types",
        choices=["text", "declared", "infer"],
        default="text",
        help="of bronze's columns",
    )
    daily.add_argument(
        "--resume",
        action="store_true",
        help="skip the tasks that this run id has finished",
    )
    daily.add_argument(
        "--take-over",
        action="store_true",
        help="start although a killed run holds the namespace",
    )

    validate = add_job_parser("validate", _validate, "check and log the four layers")
    validate.add_argument(
        "--min-rows", type=int, default=0, help="fail tables with fewer rows"
    )

    screen = add_job_parser(
        "screen",
        _screen,
        "store the good lines of landed CSV files, and quarantine the bad ones",
    )
    screen.add_argument("--source", required=True, help="landing folder of CSV files")

    ingest = add_job_parser("ingest", _ingest, "stream arriving CSV files into bronze")
    ingest.add_argument("--source", required=True, help="landing folder of CSV files")
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    compact = add_job_parser(
        "compact", _compact, "merge a table's small files, and list its retired folders"
    )
    compact.add_argument("table")

    withdraw = add_job_parser(
        "withdraw", _withdraw, "take loads out of bronze, and repair silver and gold"
    )
    withdraw.add_argument("loads", nargs="+", help="run ids of the loads")

    erase = add_job_parser(
        "erase",
        _erase,
        "erase customers from all layers, and list the old folders that may still hold them",
    )
    erase.add_argument("--requests", required=True, help="Parquet table of customer_id")

    weekly = add_job_parser(
        "weekly",
        _weekly,
        "store the weekly report on each site, and the announcements new in it",
    )
    weekly.add_argument(
        "--fetches", required=True, help="Parquet table of fetched pages"
    )
    weekly.add_argument(
        "--since", type=date.fromisoformat, help="catch up on every week from this date"
    )
    weekly.add_argument(
        "--rules", help="Parquet table of rule_id, category and keyword"
    )

    digest = add_job_parser(
        "digest", _digest, "publish the release-notes feed, digest and weekly summaries"
    )
    page_source = digest.add_mutually_exclusive_group(required=True)
    page_source.add_argument(
        "--sites", help="Parquet table of site_id and base_url, to fetch over HTTP"
    )
    page_source.add_argument(
        "--fetches", help="Parquet table of pages that were fetched before"
    )
    digest.add_argument(
        "--rules", help="Parquet table of rule_id, category and keyword"
    )
    digest.add_argument(
        "--report-url", help="link in the summaries; {site_id} and {week} are filled in"
    )
    digest.add_argument("--months", type=int, default=updates.WINDOW_MONTHS)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query.set_defaults(command=_query)
    query.add_argument(
        "name",
        choices=sorted(_discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return parser
