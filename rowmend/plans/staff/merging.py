"""Alternative strategies for resolving multiple updates per employee. These jobs are read-only."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.text import normalized_key
from rowmend.operators.batches import with_batch_status
from rowmend.operators.duplicates import latest_per_column, drop_null_keys
from rowmend.operators.lookup import look_up
from rowmend.operators.replay import replay_updates
from rowmend.operators.rule import Mode, OnDuplicate
from rowmend.operators.update import apply_if_newer, apply_update, match_updates
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    EMPLOYEE_VALUES,
    FEED_ORDER,
    LATEST_CHANGE_RULE,
    LATEST_SALARY_RULE,
    RECORD_SUMMARY_COLUMNS,
    filter_salary_updates,
)
from rowmend.plans.workspace import Workspace

SOURCE_PRECEDENCE = ("hr_core", "payroll", "directory")
"""Source systems in descending priority. Other systems and unknown batches share the lowest priority."""


def patch_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee row once per matching update, tagged with ``update_id``. Unmatched rows appear once."""
    workspace = Workspace(spark, data_dir)
    rule = replace(LATEST_CHANGE_RULE, on_duplicate=OnDuplicate.FAN_OUT, order_by=())
    matches = match_updates(
        workspace.read("employees"),
        workspace.read("employee_updates"),
        rule,
        carry=["update_id"],
    )
    return matches.result({"update_id": matches.offered("update_id")})


def update_with_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each employee's latest update in one join: fill names, patch salaries, replace departments."""
    workspace = Workspace(spark, data_dir)
    modes = {"name": Mode.FILL_NULL, "salary": Mode.PATCH, "department": Mode.REPLACE}
    records = workspace.read("employee_master").select(*RECORD_SUMMARY_COLUMNS)
    return apply_update(
        records,
        workspace.read("employee_updates"),
        replace(LATEST_CHANGE_RULE, column_modes=modes),
    )


def patch_latest_value_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch each column with its latest non-null value from a sparse feed, and include the source update id."""
    workspace = Workspace(spark, data_dir)
    feed = drop_null_keys(workspace.read("employee_updates"), EMPLOYEE_KEY)
    latest_values = latest_per_column(feed, EMPLOYEE_KEY, EMPLOYEE_VALUES, FEED_ORDER)
    return look_up(
        workspace.read("employee_master"), latest_values, EMPLOYEE_KEY, "latest"
    ).select(
        "record_id",
        "emp_id",
        *[
            F.coalesce(f"latest.{name}.value", name).alias(name)
            for name in EMPLOYEE_VALUES
        ],
        *[
            F.col(f"latest.{name}.source.update_id").alias(f"{name}_update_id")
            for name in EMPLOYEE_VALUES
        ],
    )


def patch_by_source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch each column from the highest-priority source system, breaking ties by recency."""
    workspace = Workspace(spark, data_dir)
    source_priority = F.array_position(
        F.lit(list(reversed(SOURCE_PRECEDENCE))), F.col("source_system")
    )
    batches = workspace.read("update_batches").select(
        "batch_id", source_priority.alias("trust")
    )
    feed = (
        workspace.read("employee_updates")
        .join(batches, "batch_id", "left")
        .fillna({"trust": 0})
    )
    rule = replace(
        LATEST_CHANGE_RULE,
        on_duplicate=OnDuplicate.LATEST_PER_COLUMN,
        order_by=("trust", *FEED_ORDER),
    )
    return apply_update(
        workspace.read("employee_master").select(*RECORD_SUMMARY_COLUMNS), feed, rule
    )


def patch_only_newer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch a record only if its latest update is newer than its last edit, so stale updates cannot revert it."""
    workspace = Workspace(spark, data_dir)
    records = workspace.read("employee_master").select(
        *RECORD_SUMMARY_COLUMNS, "modified_at"
    )
    return apply_if_newer(
        records, workspace.read("employee_updates"), LATEST_CHANGE_RULE, "modified_at"
    )


def patch_with_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch salaries, normalizing join key padding and case on both sides. Stored ids are unchanged."""
    workspace = Workspace(spark, data_dir)
    join_key = normalized_key(F.col("emp_id"))
    records = workspace.read("employee_master").select(
        "record_id", "emp_id", "salary", join_key.alias("key")
    )
    feed = filter_salary_updates(workspace.read("employee_updates")).withColumn(
        "key", join_key
    )
    matches = match_updates(records, feed, replace(LATEST_SALARY_RULE, keys=["key"]))
    return matches.result({"update_id": matches.offered("update_id")}).drop("key")


def replay_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records after replaying all valid batches in load order, each with its own mode and columns."""
    workspace = Workspace(spark, data_dir)
    valid_batches = with_batch_status(
        workspace.read("update_batches"), EMPLOYEE_KEY, EMPLOYEE_VALUES
    ).filter("status = 'ok'")
    batch_modes = valid_batches.select(
        "batch_id",
        "loaded_at",
        *[
            F.when(
                F.array_contains("resolved_columns", name), F.col("update_mode")
            ).alias(f"{name}_mode")
            for name in EMPLOYEE_VALUES
        ],
    )
    return replay_updates(
        workspace.read("employee_master").select(*RECORD_SUMMARY_COLUMNS),
        workspace.read("employee_updates").join(batch_modes, "batch_id"),
        EMPLOYEE_KEY,
        order_by=["loaded_at", "batch_id", "update_id"],
        modes={name: F.col(f"{name}_mode") for name in EMPLOYEE_VALUES},
    )
