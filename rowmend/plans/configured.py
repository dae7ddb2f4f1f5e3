"""Run update jobs defined in configuration, such as a JSON file."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from rowmend.operators.rule import UpdateRule
from rowmend.plans.table_update import UpdateReport, rehearse_update, update_table
from rowmend.sources.naming import TableName, open_table

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    "job_name string, status string, written_rows bigint, changed_rows bigint"
)


class JobOutcome(NamedTuple):
    """The result of one job. ``status`` is ``ok`` or ``failed``; failed jobs have no row counts."""

    job_name: str
    status: str
    written_rows: int | None = None
    changed_rows: int | None = None


def run_updates(
    spark: SparkSession, config: Mapping, dry_run: bool = False
) -> list[JobOutcome]:
    """Run the configured jobs in order. Failures are logged and do not stop subsequent jobs.

    ``config["jobs"]`` maps each job name to its ``target`` and ``updates`` (table names accepted by
    `open_table`) and its `UpdateRule` fields. ``staging`` can be set per job or globally.

    A ``dry_run`` writes nothing, so each job's counts are based on the current state of its table.
    """
    outcomes = []
    for name, job in config["jobs"].items():
        try:
            report = _run_update_job(
                spark, dry_run, **{"staging": config.get("staging"), **job}
            )
        except Exception as error:
            log.error("job %s failed: %s", name, error)
            outcomes.append(JobOutcome(name, "failed"))
        else:
            outcomes.append(
                JobOutcome(name, "ok", report.written_rows, report.changed_rows)
            )
    return outcomes


def _run_update_job(
    spark: SparkSession,
    dry_run: bool,
    /,
    target: TableName,
    updates: TableName,
    staging: str | None,
    **fields,
) -> UpdateReport:
    rule = UpdateRule(**fields)
    updates_df = open_table(spark, updates).read()
    return (
        rehearse_update(target, updates_df, rule)
        if dry_run
        else update_table(target, updates_df, rule, staging)
    )
