"""Update jobs with validation and reconciliation, to reject invalid updates and verify successful ones."""

import logging
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowmend.errors import CheckFailedError, DuplicateKeyError
from rowmend.operators.checks import PublishGate
from rowmend.operators.diagnosis import key_coverage, find_duplicate_keys
from rowmend.operators.rule import Mode, UpdateRule
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    EMPLOYEE_SCHEMA,
    EMPLOYEE_VALUES,
    LATEST_CHANGE_RULE,
)
from rowmend.plans.table_update import update_table
from rowmend.plans.workspace import Workspace
from rowmend.sources.inline import inline_rows

log = logging.getLogger(__name__)


def refuse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a patch that requires unique update keys, and return the duplicate keys that block it.

    A rejected patch is logged and leaves the table unchanged. If there are no duplicates, the patch is applied
    and the result is empty.
    """
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    feed = workspace.read("employee_updates")
    with suppress(DuplicateKeyError):
        update_table(
            employees,
            feed,
            UpdateRule(EMPLOYEE_KEY, EMPLOYEE_VALUES),
            workspace.staging,
        )
    return find_duplicate_keys(employees.read(), feed, EMPLOYEE_KEY, EMPLOYEE_VALUES)


def check_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a patch and a replace on separate copies, and publish each only if it keeps all rows and has no nulls.

    Returns one row per mode and check, with the violation count and whether a new version was published.
    """
    workspace = Workspace(spark, data_dir)
    feed = workspace.read("employee_updates")
    results = []
    for mode in (Mode.PATCH, Mode.REPLACE):
        employees, gate = workspace.working_copy(
            "employees", f"employees_{mode}"
        ), PublishGate(EMPLOYEE_SCHEMA)
        initial_version = employees.version()
        with suppress(CheckFailedError):
            update_table(
                employees,
                feed,
                replace(LATEST_CHANGE_RULE, mode=mode),
                workspace.staging,
                gate,
            )
        published = employees.version() != initial_version
        results += [
            (mode.value, check, count, published)
            for check, count in gate.violations.items()
        ]
    return inline_rows(
        spark,
        results,
        "update_mode string, check_name string, violations bigint, published boolean",
    )


def update_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the employee master and return one row of read, dropped, matched, changed and written counts."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    feed = workspace.read("employee_updates")
    coverage = key_coverage(master.read(), feed, EMPLOYEE_KEY).first()
    report = update_table(master, feed, LATEST_CHANGE_RULE, workspace.staging)
    counts = coverage.asDict() | {
        "matched_rows": report.matched_rows,
        "changed_rows": report.changed_rows,
        "written_rows": master.read().count(),
    }
    log.info("run report for %s: %s", master.name, counts)
    return inline_rows(spark, [list(counts.values())], list(counts))
