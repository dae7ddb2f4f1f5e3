"""Simulate production failures on working copies: an interrupted run, a bad update and concurrent writes.

Run these jobs on a new cluster or file system to verify that publishing works correctly there.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from threading import Barrier, BrokenBarrierError

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.effects import row_differences
from rowmend.operators.rule import Mode, UpdateRule
from rowmend.plans.conventions import (
    NON_CONFLICTING_SALARY_RULE,
    EMPLOYEE_VALUES,
    LATEST_CHANGE_RULE,
    LATEST_SALARY_RULE,
    RECORD_SUMMARY_COLUMNS,
    filter_salary_updates,
)
from rowmend.plans.revert import revert_version
from rowmend.plans.table_update import update_table
from rowmend.plans.workspace import Workspace

MID_YEAR = "2025-07-01T00:00:00Z"


class _SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately."""


def _fail_before_publish(old: DataFrame, staged: DataFrame) -> None:
    raise _SimulatedFailure("stopped on purpose after staging")


def _union_phases(**phase_dfs: DataFrame) -> DataFrame:
    first, second = [
        df.select(F.lit(phase).alias("phase"), "*") for phase, df in phase_dfs.items()
    ]
    return first.union(second)


def _split_at_mid_year(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_first_half = F.col("received_at") < F.lit(MID_YEAR).cast("timestamp")
    return feed.filter(is_first_half), feed.filter(~is_first_half)


def restart_interrupted_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a salary patch between staging and publishing, then rerun it with the same arguments.

    Returns the table contents for the phases ``after_stop`` (still unchanged) and ``after_restart``.
    """
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    update_args = (
        employees.name,
        filter_salary_updates(workspace.read("employee_updates")),
        LATEST_SALARY_RULE,
        workspace.staging,
    )
    with suppress(_SimulatedFailure):
        update_table(*update_args, check=_fail_before_publish)
    after_stop = employees.read()
    update_table(*update_args)
    return _union_phases(after_stop=after_stop, after_restart=employees.read())


def rollback_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch with the first half-year's updates, mistakenly apply the rest in replace mode, and roll that run back.

    Returns the table contents for the phases ``before_rollback`` and ``after_rollback``.
    """
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    first_half, second_half = _split_at_mid_year(workspace.read("employee_updates"))
    update_table(employees, first_half, LATEST_CHANGE_RULE, workspace.staging)
    update_table(
        employees,
        second_half,
        replace(LATEST_CHANGE_RULE, mode=Mode.REPLACE),
        workspace.staging,
    )
    before_rollback = employees.read()
    employees.rollback()
    return _union_phases(
        before_rollback=before_rollback, after_rollback=employees.read()
    )


def revert_earlier_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistakenly update the wide table in replace mode, patch it with later updates, and revert only the first run.

    Returns the stored records, which match the result of applying only the second run.
    """
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    first_half, second_half = _split_at_mid_year(workspace.read("employee_updates"))
    update_table(
        master,
        first_half,
        replace(LATEST_CHANGE_RULE, mode=Mode.REPLACE),
        workspace.staging,
    )
    bad_version = master.version().number
    update_table(master, second_half, LATEST_CHANGE_RULE, workspace.staging)
    revert_version(
        master,
        bad_version,
        "record_id",
        EMPLOYEE_VALUES,
        workspace.staging,
        [(second_half, LATEST_CHANGE_RULE)],
    )
    return master.read().select(*RECORD_SUMMARY_COLUMNS)


def diff_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the employee table and return the added and removed rows, showing what a rollback would undo."""
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    update_table(
        employees,
        workspace.read("employee_updates"),
        LATEST_CHANGE_RULE,
        workspace.staging,
    )
    current = employees.snapshot()
    return row_differences(
        employees.snapshot(current.version.previous).rows, current.rows
    )


def concurrent_updates_one_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run salary and department updates concurrently on the employee table without losing either update.

    Both jobs finish staging before either publishes, which forces a write conflict. The second job
    to publish detects the conflict and retries against the new version.
    """
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    department_updates = workspace.read("employee_updates").filter(
        "department IS NOT NULL"
    )
    jobs = [
        (workspace.read("salary_updates"), NON_CONFLICTING_SALARY_RULE),
        (department_updates, replace(LATEST_CHANGE_RULE, columns=["department"])),
    ]
    staging_barrier = Barrier(len(jobs))

    def wait_until_all_staged(old: DataFrame, staged: DataFrame) -> None:
        with suppress(BrokenBarrierError):
            staging_barrier.wait()

    def run_update(updates: DataFrame, rule: UpdateRule) -> None:
        try:
            update_table(
                employees.name,
                updates,
                rule,
                workspace.staging,
                check=wait_until_all_staged,
            )
        finally:
            staging_barrier.abort()

    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(run_update), *job)
            for job in jobs
        ]:
            future.result()
    return employees.read()
