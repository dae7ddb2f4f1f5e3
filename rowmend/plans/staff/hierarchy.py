"""Updates that traverse chains of arbitrary depth: reporting lines, superseded ids, and department merges."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.chains import resolve_chains
from rowmend.operators.duplicates import latest_per_key, drop_null_keys
from rowmend.operators.lookup import look_up
from rowmend.operators.update import match_updates
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    FEED_ORDER,
    LATEST_SALARY_RULE,
    filter_salary_updates,
)
from rowmend.plans.workspace import Workspace


def inherit_cost_centers(records: DataFrame) -> DataFrame:
    """Fill missing cost centers from the nearest manager up the hierarchy who has one.

    ``source_record_id`` identifies the source record and ``hops`` is the distance to it. All three
    columns stay null if the manager chain ends or enters a cycle before a cost center is found.
    """
    employees = _get_latest_records(records, "manager_id", "cost_center")
    chains = resolve_chains(
        employees.filter("cost_center IS NULL"), "emp_id", "manager_id"
    )
    resolved_managers = look_up(
        records.filter("cost_center IS NULL"), chains, {"manager_id": "node"}, "chain"
    ).selectExpr(
        "record_id",
        "IF(chain.node IS NULL, manager_id, chain.end) AS emp_id",
        "CAST(1 + coalesce(chain.hops, 0) AS INT) AS hops",
    )
    inherited_cost_centers = look_up(
        resolved_managers,
        employees.filter("cost_center IS NOT NULL"),
        EMPLOYEE_KEY,
        "source",
    ).selectExpr(
        "record_id",
        "source.cost_center",
        "source.record_id AS source_record_id",
        "IF(source.record_id IS NULL, NULL, hops) AS hops",
    )
    existing_cost_centers = records.filter("cost_center IS NOT NULL").selectExpr(
        "record_id", "cost_center", "record_id AS source_record_id", "0 AS hops"
    )
    return existing_cost_centers.unionByName(inherited_cost_centers)


def patch_salaries_by_final_id(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Patch each record with the latest salary across all ids that resolve to the same final id.

    An id whose successor chain enters a cycle resolves to itself.
    """
    chains = resolve_chains(
        _get_latest_records(records, "superseded_by"), "emp_id", "superseded_by"
    )

    def with_final_id(df: DataFrame) -> DataFrame:
        joined = look_up(df, chains, {"emp_id": "node"}, "chain")
        return joined.withColumn(
            "final_emp_id", F.coalesce("chain.end", "emp_id")
        ).drop("chain")

    # Deduplicate by the incoming id first to avoid joining the full feed.
    salary_updates = drop_null_keys(filter_salary_updates(feed), EMPLOYEE_KEY).select(
        "emp_id", "salary", *FEED_ORDER
    )
    matches = match_updates(
        with_final_id(records.select("record_id", "emp_id", "salary")),
        with_final_id(latest_per_key(salary_updates, EMPLOYEE_KEY, FEED_ORDER)),
        replace(LATEST_SALARY_RULE, keys=["final_emp_id"]),
    )
    patched = matches.result({"update_id": matches.offered("update_id")})
    return patched.select("record_id", "emp_id", "final_emp_id", "salary", "update_id")


def move_to_surviving_departments(
    records: DataFrame, departments: DataFrame
) -> DataFrame:
    """Reassign each record to its final merged department. Cycles are flagged ``circular`` and left unchanged."""
    chains = resolve_chains(departments, "department", "merged_into")
    return look_up(records, chains, {"department": "node"}, "chain").selectExpr(
        "record_id",
        "department AS old_department",
        "coalesce(chain.end, department) AS department",
        "CAST(coalesce(chain.hops, 0) AS INT) AS hops",
        "chain.node IS NOT NULL AND chain.end IS NULL AS circular",
    )


def _get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each non-null employee id."""
    keyed_records = drop_null_keys(
        records.select("emp_id", "record_id", *columns), EMPLOYEE_KEY
    )
    return latest_per_key(keyed_records, EMPLOYEE_KEY, ["record_id"])


def fill_cost_center_from_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cost center, filling missing values from the manager hierarchy."""
    return inherit_cost_centers(Workspace(spark, data_dir).read("employee_master"))


def patch_through_superseded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the salaries of rehired employees from updates sent under any of their ids."""
    workspace = Workspace(spark, data_dir)
    return patch_salaries_by_final_id(
        workspace.read("employee_master"), workspace.read("employee_updates")
    )


def apply_department_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each record to its final department after all merges, and flag circular merges."""
    workspace = Workspace(spark, data_dir)
    return move_to_surviving_departments(
        workspace.read("employee_master"), workspace.read("departments")
    )
