"""Configuration-driven nightly updates across multiple tables."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.plans.configured import OUTCOME_SCHEMA, run_updates
from rowmend.plans.conventions import (
    CORRECTION_ORDER,
    EMPLOYEE_KEY,
    EMPLOYEE_VALUES,
    FEED_ORDER,
    PAYROLL_KEY,
)
from rowmend.plans.workspace import Workspace
from rowmend.sources.inline import inline_rows


def run_configured_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run patch, replace and fill-null jobs from one configuration and report each job's outcome.

    The ``broken`` job references a nonexistent column to show that an invalid entry is reported,
    writes nothing, and does not block subsequent jobs.
    """
    workspace = Workspace(spark, data_dir)
    staff_config = {
        "target": workspace.working_copy("employees").name,
        "updates": workspace.input_path("employee_updates"),
        "keys": EMPLOYEE_KEY,
        "columns": EMPLOYEE_VALUES,
        "mode": "patch",
        "on_duplicate": "latest",
        "order_by": FEED_ORDER,
    }
    payroll_config = {
        "target": workspace.working_copy("payroll_entries").name,
        "updates": workspace.input_path("payroll_corrections"),
        "keys": PAYROLL_KEY,
        "columns": ["amount", "memo"],
        "mode": "replace",
        "on_duplicate": "latest",
        "order_by": CORRECTION_ORDER,
    }
    sites_config = {
        "target": workspace.working_copy("employee_master").name,
        "updates": workspace.input_path("departments"),
        "keys": ["department"],
        "columns": ["site"],
        "mode": "fill_null",
    }
    jobs = {
        "staff": staff_config,
        "broken": staff_config | {"columns": ["bonus"]},
        "payroll": payroll_config,
        "sites": sites_config,
    }
    return inline_rows(
        spark,
        run_updates(spark, {"staging": workspace.staging, "jobs": jobs}),
        OUTCOME_SCHEMA,
    )
