"""Command-line interface to build the marts, test them, or run a single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from subledger.catalog import JOBS, JOB_MODULES
from subledger.plans.loading.archive_loads import with_archives
from subledger.plans.marts.publish import Marts, log_failures
from subledger.plans.quality.suite import check_views
from subledger.session import build_session, checkpoint
from subledger.settings import AUDIT_START, TODAY
from subledger.sources.tables import Tables
from subledger.streaming.runner import TriggerConfig

EXIT_TESTS_FAILED = 3

# Maps each job that reports data tests to the SQL predicate that selects its failures.
_FAILURE_CONDITIONS = {
    "data_test_report": "NOT passed",
    "build_and_test_all": "failed_tests > 0",
}

_OUTPUT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

_OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda value: tuple(map(int, value.split(","))),
    type(None): str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return `EXIT_TESTS_FAILED` if a data test failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for module in JOB_MODULES:
            print(f"\n{_get_doc_summary(module)}")
            for name in module.__all__:
                print(f"  {name:30}{_get_doc_summary(JOBS[name])}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("subledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return 0 if options.action(spark, options) else EXIT_TESTS_FAILED


def _load_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    tables = Tables(spark, options.data)
    if options.with_archives:
        tables = with_archives(tables, options.warehouse)
    return tables.summarized()


def _create_marts(spark: SparkSession, options: argparse.Namespace) -> Marts:
    return Marts(_load_tables(spark, options), options.warehouse, options.audit_start)


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild and overwrite both stored marts."""
    _create_marts(spark, options).build()
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all data tests on the stored marts, or on computed marts if no warehouse is given."""
    if options.warehouse:
        return _create_marts(spark, options).test(options.today)
    report = check_views(
        _load_tables(spark, options), options.today, options.audit_start
    )
    return log_failures(report) == 0


def _build_and_test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild and overwrite both stored marts, then run all data tests and save the report."""
    marts = _create_marts(spark, options)
    marts.build()
    return marts.test(options.today)


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one job and show or write its result."""
    job, params = JOBS[options.job], vars(options)
    if "interval" in params:
        params["pace"] = TriggerConfig(options.files_per_batch, options.interval)
    df = job(
        spark, options.data, **{name: params[name] for name in _get_job_defaults(job)}
    )

    failure_condition = _FAILURE_CONDITIONS.get(options.job)
    if failure_condition:
        df = checkpoint(df)
    if options.output:
        df.write.save(options.output, options.format, **_OUTPUT_OPTIONS[options.format])
    else:
        df.show(options.show, truncate=False)
    return failure_condition is None or df.where(failure_condition).isEmpty()


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the job's parameter defaults, excluding the session and the input directory."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, TriggerConfig):
        for field, value in vars(default).items():
            _add_option(parser, field, value)
        return
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_OPTION_PARSERS.get(type(default), type(default)),
        default=default,
        help="default: %(default)s",
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder of the raw tables, or catalog:SCHEMA"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")

    parser = argparse.ArgumentParser(prog="subledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List all jobs.")
    for name, action in {
        "build": _build,
        "test": _test,
        "build-and-test": _build_and_test,
    }.items():
        command = commands.add_parser(
            name, parents=[common], help=_get_doc_summary(action)
        )
        command.add_argument(
            "--warehouse", required=name != "test", help="folder of the marts"
        )
        command.add_argument(
            "--with-archives",
            action="store_true",
            help="load delivered archives and include them",
        )
        _add_option(command, "audit_start", AUDIT_START)
        if name != "build":
            _add_option(command, "today", TODAY)
        command.set_defaults(action=action)

    run_parser = commands.add_parser("run", help=_get_doc_summary(_run))
    run_parser.set_defaults(action=_run)
    job_parsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = job_parsers.add_parser(
            name, parents=[common], description=inspect.getdoc(job)
        )
        command.add_argument("--output", help="new folder to write the rows to")
        command.add_argument("--format", choices=_OUTPUT_OPTIONS, default="parquet")
        command.add_argument(
            "--show", type=int, default=30, help="rows to print without --output"
        )
        for option, default in _get_job_defaults(job).items():
            _add_option(command, option, default)
    return parser
