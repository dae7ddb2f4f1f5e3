"""Read-only jobs that profile missing values in the employee tables and preview the change feed's impact."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.diagnosis import null_profile
from rowmend.operators.effects import changed_values, group_impact, compare_modes
from rowmend.operators.update import match_updates
from rowmend.plans.conventions import (
    LATEST_CHANGE_RULE,
    LATEST_SALARY_RULE,
    RECORD_SUMMARY_COLUMNS,
    filter_salary_updates,
)
from rowmend.plans.workspace import Workspace

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 2_000
"""The maximum rank error of a quantile is the row count divided by this value."""


def null_profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and populated values per column of the wide table to find columns that need backfilling."""
    return null_profile(Workspace(spark, data_dir).read("employee_master"))


def change_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old value, new value and update ID for each value that patching the wide table would change."""
    workspace = Workspace(spark, data_dir)
    records = workspace.read("employee_master").select(*RECORD_SUMMARY_COLUMNS)
    matches = match_updates(
        records, workspace.read("employee_updates"), LATEST_CHANGE_RULE
    )
    changes = changed_values(
        matches,
        ["record_id", "emp_id", matches.offered("update_id").alias("update_id")],
    )
    return changes.select(
        "record_id", "column_name", "emp_id", "old_value", "new_value", "update_id"
    )


def compare_update_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the wide table that each update mode would fill, overwrite or clear."""
    workspace = Workspace(spark, data_dir)
    records = workspace.read("employee_master").select(*RECORD_SUMMARY_COLUMNS)
    return compare_modes(
        match_updates(records, workspace.read("employee_updates"), LATEST_CHANGE_RULE)
    )


def salary_impact_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how patching the employee table would change each department's headcount and salary cost."""
    workspace = Workspace(spark, data_dir)
    rule = replace(LATEST_CHANGE_RULE, columns=["salary", "department"])
    matches = match_updates(
        workspace.read("employees"), workspace.read("employee_updates"), rule
    )
    return group_impact(matches, "department", "salary")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's salary quantiles before and after patching salaries, to catch a bad load early."""
    workspace = Workspace(spark, data_dir)
    matches = match_updates(
        workspace.read("employees"),
        filter_salary_updates(workspace.read("employee_updates")),
        LATEST_SALARY_RULE,
    )

    def estimate_quantiles(salary: Column) -> Column:
        return F.percentile_approx(salary, list(QUANTILES.values()), QUANTILE_ACCURACY)

    return (
        matches.rows.groupBy("department")
        .agg(
            F.count("*").alias("row_count"),
            estimate_quantiles(F.col("salary")).alias("before"),
            estimate_quantiles(matches.new("salary")).alias("after"),
        )
        .unpivot(["department", "row_count"], ["before", "after"], "stage", "quantiles")
        .select(
            "department",
            "stage",
            "row_count",
            *[
                F.get("quantiles", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
