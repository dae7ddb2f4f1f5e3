"""Load updates delivered by other teams as CSV or JSON files, quarantining invalid lines and applying the rest.

The loaders accept lines from a table or directly from files via `read_lines`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.operators.evaluation import cached
from rowmend.operators.rule import Mode, OnDuplicate, UpdateRule
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    EMPLOYEE_VALUES,
    RECORD_SUMMARY_COLUMNS,
)
from rowmend.plans.table_update import UpdateReport, append_missing, update_table
from rowmend.plans.workspace import Workspace
from rowmend.sources.lines import (
    CSV_SKIPPED_STATUSES,
    parse_csv_lines,
    parse_json_lines,
    filter_rejected_lines,
    filter_valid_lines,
    clear_valid_line_bodies,
)
from rowmend.sources.table import Table
from rowmend.sources.versioned import VersionedTable

LINE_SCHEMA = (
    StructType()
    .add("emp_id", "string", nullable=False)
    .add("name", "string")
    .add("salary", "integer")
    .add("department", "string")
)
LATEST_LINE_RULE = UpdateRule(
    EMPLOYEE_KEY, EMPLOYEE_VALUES, on_duplicate=OnDuplicate.LATEST, order_by=["line_id"]
)
LATEST_FIELD_RULE = replace(
    LATEST_LINE_RULE,
    mode=Mode.REPLACE,
    on_duplicate=OnDuplicate.LATEST_PER_COLUMN,
    field_mask="members",
)


def load_csv_lines(
    target: Table, lines: DataFrame, quarantine: VersionedTable, staging: str
) -> UpdateReport:
    """Patch ``target`` from each employee's latest valid line. Empty fields keep the stored value."""
    return _load_parsed_lines(
        target,
        parse_csv_lines(lines, LINE_SCHEMA),
        LATEST_LINE_RULE,
        quarantine,
        staging,
        CSV_SKIPPED_STATUSES,
    )


def load_json_lines(
    target: Table, lines: DataFrame, quarantine: VersionedTable, staging: str
) -> UpdateReport:
    """Update each column of ``target`` from the latest valid line containing that field, even if it is null.

    Every line must be a record, so empty lines are also quarantined.
    """
    return _load_parsed_lines(
        target,
        parse_json_lines(lines, LINE_SCHEMA),
        LATEST_FIELD_RULE,
        quarantine,
        staging,
    )


def _load_parsed_lines(
    target: Table,
    parsed_lines: DataFrame,
    rule: UpdateRule,
    quarantine: VersionedTable,
    staging: str,
    skipped_statuses: tuple = (),
) -> UpdateReport:
    with cached(clear_valid_line_bodies(parsed_lines)) as cached_lines:
        append_missing(
            quarantine,
            filter_rejected_lines(cached_lines, skipped_statuses),
            ["file_name", "line_no", "body"],
            staging,
        )
        return update_table(target, filter_valid_lines(cached_lines), rule, staging)


def _read_input_lines(workspace: Workspace, file_format: str) -> DataFrame:
    lines = workspace.read("update_lines").filter(F.col("file_format") == file_format)
    return lines.select("line_id", "file_name", "line_no", "body")


def validate_csv_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed values of each valid CSV line and the rejection reason for each invalid one."""
    parsed_lines = parse_csv_lines(
        _read_input_lines(Workspace(spark, data_dir), "csv"), LINE_SCHEMA
    )
    return parsed_lines.select("line_id", "status", *LINE_SCHEMA.names)


def patch_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines, patch the employee table from the valid ones, and return the updated table."""
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    load_csv_lines(
        employees,
        _read_input_lines(workspace, "csv"),
        workspace.table("quarantined_lines"),
        workspace.staging,
    )
    return employees.read()


def update_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the wide table from JSON lines. A missing field keeps the stored value; an explicit null clears it."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    load_json_lines(
        master,
        _read_input_lines(workspace, "json"),
        workspace.table("quarantined_lines"),
        workspace.staging,
    )
    return master.read().select(*RECORD_SUMMARY_COLUMNS)
