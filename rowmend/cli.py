"""The command line: run configured updates, look after versioned tables, and start ready-made jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rowmend.errors import UpdateError
from rowmend.plans.configured import run_updates
from rowmend.plans.registry import discover_jobs
from rowmend.plans.revert import revert_version
from rowmend.session import build_session
from rowmend.sources.naming import open_table
from rowmend.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a session if ``spark`` is not provided."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowmend").setLevel(logging.INFO)
    if arguments.command is _list_jobs:
        return _list_jobs()
    try:
        return arguments.command(
            spark or build_session(settings=dict(arguments.conf)), arguments
        )
    except (UpdateError, AnalysisException) as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowmend", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, /, **positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "configuration", type=_load_json_file, help="a JSON file that lists the updates"
    )
    run_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="count what each update would change, and write nothing",
    )
    add_command(
        "adopt",
        _adopt_table,
        source="Parquet files",
        table="the folder of the new table",
    )
    add_command("show", _show_table, table="a table's folder or catalog name")
    add_command("history", _show_history, table="a versioned table's folder")
    add_command("rollback", _rollback, table="a versioned table's folder")
    revert_parser = add_command(
        "revert",
        _revert,
        table="a versioned table's folder",
        row_id="a column that identifies each row",
    )
    revert_parser.add_argument(
        "version", type=int, help="the version to undo, as listed by 'history'"
    )
    revert_parser.add_argument("columns", nargs="+", help="the columns to restore")
    unused_parser = add_command(
        "unused", _list_unused_folders, table="a versioned table's folder"
    )
    unused_parser.add_argument(
        "--keep",
        type=int,
        required=True,
        help="the number of versions that must stay readable",
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command(
        "job",
        _run_job,
        name="a name listed by 'jobs'",
        data_dir="a folder of <table>.parquet inputs",
    )
    job_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a configured list of updates; the exit status is 1 if any failed."""
    outcomes = run_updates(spark, arguments.configuration, arguments.dry_run)
    for outcome in outcomes:
        print(json.dumps(outcome._asdict()))
    return int(any(outcome.status != "ok" for outcome in outcomes))


def _adopt_table(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Start a versioned table from Parquet files, without copying or changing them."""
    VersionedTable(spark, arguments.table).adopt(arguments.source)
    return 0


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Print the first rows of a table."""
    open_table(spark, arguments.table).read().show()
    return 0


def _show_history(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List a table's versions and the folders that each of them needs."""
    table = VersionedTable(spark, arguments.table)
    for version_number in range(1, table.version().number + 1):
        version = table.version(version_number)
        print(
            json.dumps(
                {
                    "version": version_number,
                    "previous": version.previous,
                    "folders": version.folders,
                }
            )
        )
    return 0


def _rollback(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Return a table to its previous state."""
    VersionedTable(spark, arguments.table).rollback()
    return 0


def _revert(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Undo one earlier version of a table, keeping what later versions changed."""
    revert_version(
        VersionedTable(spark, arguments.table),
        arguments.version,
        arguments.row_id,
        arguments.columns,
    )
    return 0


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List the folders that a table's latest versions do not need. Nothing is removed."""
    for folder in VersionedTable(spark, arguments.table).unused_folders(arguments.keep):
        print(folder)
    return 0


def _list_jobs() -> int:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a ready-made job on a folder of input tables."""
    jobs = discover_jobs()
    if arguments.name not in jobs:
        raise UpdateError(
            f"there is no job {arguments.name!r}; 'rowmend jobs' lists them"
        )
    result_df = jobs[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return 0
