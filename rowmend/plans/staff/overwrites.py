"""Standard jobs that read an employee table, update it by id, and overwrite it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowmend.operators.checks import require_schema
from rowmend.operators.duplicates import disputed_rows
from rowmend.operators.rule import Mode, OnDuplicate
from rowmend.operators.update_sql import named_view
from rowmend.plans.conventions import (
    NON_CONFLICTING_SALARY_RULE,
    EMPLOYEE_KEY,
    EMPLOYEE_SCHEMA,
    FEED_ORDER,
    LATEST_CHANGE_RULE,
    LATEST_SALARY_RULE,
    SALARY_LIST_SCHEMA,
    filter_salary_updates,
)
from rowmend.plans.table_update import (
    UpdateReport,
    patch_table,
    replace_in_table,
    update_table,
    update_table_sql,
)
from rowmend.plans.workspace import Workspace
from rowmend.sources.inline import inline_rows
from rowmend.sources.naming import TableName, open_table, qualify_table_name
from rowmend.sources.versioned import VersionedTable

PREVIEW_ROWS = 20


def patch_employees(
    spark: SparkSession, target: TableName, feed: TableName, staging: str
) -> UpdateReport:
    """Patch name, salary and department from each employee's latest update."""
    return update_table(
        target, open_table(spark, feed).read(), LATEST_CHANGE_RULE, staging
    )


def patch_salaries(
    spark: SparkSession, target: TableName, feed: TableName, staging: str
) -> UpdateReport:
    """Patch each employee with the latest salary in the feed. All other columns pass through unchanged."""
    return update_table(
        target,
        filter_salary_updates(open_table(spark, feed).read()),
        LATEST_SALARY_RULE,
        staging,
    )


def fill_salaries(
    spark: SparkSession, target: TableName, feed: TableName, staging: str
) -> UpdateReport:
    """Like `patch_salaries`, but only for employees whose salary is null."""
    rule = replace(LATEST_SALARY_RULE, mode=Mode.FILL_NULL)
    return update_table(
        target, filter_salary_updates(open_table(spark, feed).read()), rule, staging
    )


def apply_raises(
    spark: SparkSession, dataset: str, raises: list[tuple[str, int]], staging: str
) -> None:
    """Apply a short list of ``(emp_id, salary)`` pairs to the dataset's ``employees`` table using Spark SQL."""
    updates = inline_rows(spark, raises, SALARY_LIST_SCHEMA)
    rule = replace(NON_CONFLICTING_SALARY_RULE, on_duplicate=OnDuplicate.ERROR)
    update_table_sql(qualify_table_name(dataset, "employees"), updates, rule, staging)


def apply_salary_list(
    spark: SparkSession,
    target: TableName,
    salary_list: TableName,
    conflicts_table: VersionedTable,
    staging: str,
) -> UpdateReport:
    """Apply an unordered list of new salaries, and print a preview of the updated table.

    Neither input may contain nulls. Conflicting salaries for an employee cannot be resolved without
    an ordering, so they are skipped and written to ``conflicts_table`` for manual review.
    """
    table = open_table(spark, target)
    updates = open_table(spark, salary_list).read()
    require_schema(table.read(), EMPLOYEE_SCHEMA, "employee table")
    require_schema(updates, SALARY_LIST_SCHEMA, "salary list")
    conflicts_table.write(
        disputed_rows(updates.select(SALARY_LIST_SCHEMA.names), EMPLOYEE_KEY)
    )
    report = update_table(table, updates, NON_CONFLICTING_SALARY_RULE, staging)
    table.read().show(PREVIEW_ROWS)
    return report


def update_employee_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch names, salaries and departments from the change feed, overwrite the employee table, and read it back.

    Only the latest update is applied: a null in it keeps the stored value, even if an older
    update has a non-null value.
    """
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    patch_employees(
        spark,
        employees.name,
        workspace.input_path("employee_updates"),
        workspace.staging,
    )
    return employees.read()


def patch_wide_table_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the salaries in the wide table and overwrite it, preserving all other columns and their order."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    patch_salaries(
        spark, master.name, workspace.input_path("employee_updates"), workspace.staging
    )
    return master.read()


def fill_wide_table_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null salaries in the wide table and overwrite it, preserving all existing salaries."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    fill_salaries(
        spark, master.name, workspace.input_path("employee_updates"), workspace.staging
    )
    return master.read()


def update_salaries_with_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and apply the salary list, print a preview, and return the full updated employee table."""
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    conflicts_table = workspace.table("withheld_salaries")
    apply_salary_list(
        spark,
        employees.name,
        workspace.input_path("salary_updates"),
        conflicts_table,
        workspace.staging,
    )
    return employees.read()


def replace_on_one_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each employee's values with their latest update, including nulls, and overwrite the table."""
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    feed = workspace.read("employee_updates")
    replace_in_table(
        employees.name,
        feed,
        EMPLOYEE_KEY,
        workspace.staging,
        on_duplicate=OnDuplicate.LATEST,
        order_by=FEED_ORDER,
    )
    return employees.read()


def patch_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch salaries from a view of the payroll system's updates, referenced by name like a table."""
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    payroll_batches = workspace.read("update_batches").filter(
        "source_system = 'payroll'"
    )
    payroll_updates = filter_salary_updates(workspace.read("employee_updates")).join(
        payroll_batches, "batch_id", "left_semi"
    )
    with named_view(payroll_updates, "payroll_salaries") as view:
        patch_salaries(spark, employees.name, view, workspace.staging)
    return employees.read()


def patch_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each record's denormalized division, cost center and site from the departments table."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    patch_table(
        master.name,
        workspace.read("departments").drop("merged_into"),
        ["department"],
        workspace.staging,
    )
    return master.read().select(
        "record_id", "department", "division", "cost_center", "site"
    )
