"""Repair employee tables: deduplicate rows, fill missing salaries, and reconcile out-of-sync copies."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.names import column
from rowmend.operators.duplicates import most_common_per_key, consistent_per_key
from rowmend.operators.lookup import look_up
from rowmend.operators.ordered import lower_median
from rowmend.operators.update import derive_patch
from rowmend.plans.conventions import EMPLOYEE_KEY, LATEST_CHANGE_RULE
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage
from rowmend.sources.table import Table
from rowmend.sources.versioned import VersionedTable


def deduplicate_employees(
    table: Table, discarded_table: VersionedTable, staging: str
) -> DataFrame:
    """Keep each id's most common row, and move its other variants to ``discarded_table``.

    Ties are broken by salary descending, then by name and department ascending. Returns the retained
    rows with the number of ``copies`` and ``variants`` each id had.
    """
    snapshot = table.snapshot()
    columns = snapshot.rows.columns
    tie_breakers = [-F.col("salary").cast("long"), F.col("name"), F.col("department")]
    deduplicated = stage(
        most_common_per_key(snapshot.rows, EMPLOYEE_KEY, tie_breakers), staging
    ).read()
    resolved_conflicts = deduplicated.filter("variants > 1").select(columns)
    discarded_rows = look_up(
        snapshot.rows, resolved_conflicts, EMPLOYEE_KEY, "_kept"
    ).filter(F.struct(*columns) != F.col("_kept"))
    # Write the discarded variants first so a failure between the two writes cannot lose them.
    discarded_table.write(
        discarded_rows.groupBy(columns).agg(F.count("*").alias("copies"))
    )
    table.replace_rows(deduplicated.select(columns), snapshot, staging)
    return deduplicated


def with_fallback_salaries(
    records: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each record's first non-null salary, with its origin in ``salary_source``.

    The order of precedence is the record itself, then ``sources`` in order, then the exact lower median of
    the department's stored salaries. A source with conflicting salaries for an id is skipped for that id.
    """
    consistent_sources = [
        consistent_per_key(
            source_df.select("emp_id", F.col("salary").alias(name)), EMPLOYEE_KEY
        )
        for name, source_df in sources.items()
    ]
    salary_lookup = reduce(
        lambda left, right: left.join(right, "emp_id", "full"), consistent_sources
    )
    missing_salaries = look_up(
        records.filter("salary IS NULL"), salary_lookup, EMPLOYEE_KEY, "listed"
    )
    missing_salaries = look_up(
        missing_salaries,
        lower_median(records, ["department"], "salary"),
        ["department"],
        "median",
    )

    fallbacks = {name: column("listed", name) for name in sources} | {
        "department": F.col("median.salary")
    }
    source_labels = [
        F.when(salary.isNotNull(), name) for name, salary in fallbacks.items()
    ]
    filled_salaries = missing_salaries.select(
        "record_id",
        "emp_id",
        F.coalesce(*fallbacks.values()).alias("salary"),
        F.coalesce(*source_labels, F.lit("none")).alias("salary_source"),
    )
    existing_salaries = records.filter("salary IS NOT NULL").select(
        "record_id", "emp_id", "salary"
    )
    return existing_salaries.withColumn("salary_source", F.lit("stored")).unionByName(
        filled_salaries
    )


def repair_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore one row per id in an employee table that was fanned out by joins on duplicate keys."""
    workspace = Workspace(spark, data_dir)
    return deduplicate_employees(
        workspace.working_copy("employees"),
        workspace.table("discarded_variants"),
        workspace.staging,
    )


def fill_salary_from_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the wide table's missing salaries from the salary list, the narrow table or the department's median."""
    workspace = Workspace(spark, data_dir)
    sources = {
        table: workspace.read(table) for table in ("salary_updates", "employees")
    }
    return with_fallback_salaries(workspace.read("employee_master"), sources)


def derive_update_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal patch that syncs the narrow employee table with each id's latest wide record."""
    workspace = Workspace(spark, data_dir)
    rule = replace(LATEST_CHANGE_RULE, order_by=["record_id"])
    return derive_patch(
        workspace.read("employees"), workspace.read("employee_master"), rule
    )
