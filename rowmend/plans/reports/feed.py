"""Profile and validate the change feed, before or after it is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.dates import utc_month
from rowmend.operators.batches import with_batch_status
from rowmend.operators.diagnosis import simultaneous_conflicts, unmatched_with_cause
from rowmend.operators.history import build_validity_periods
from rowmend.operators.sketches import distinct_keys_by_period, frequent_keys
from rowmend.plans.conventions import EMPLOYEE_KEY, EMPLOYEE_VALUES, FEED_ORDER
from rowmend.plans.workspace import Workspace

HOT_KEY_FRACTION = 0.01


def validate_batch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listed batch's mode and columns against the employee table, and count its updates."""
    workspace = Workspace(spark, data_dir)
    update_counts = (
        workspace.read("employee_updates")
        .groupBy("batch_id")
        .agg(F.count_distinct("update_id").alias("updates"))
    )
    return (
        with_batch_status(
            workspace.read("update_batches"), EMPLOYEE_KEY, EMPLOYEE_VALUES
        )
        .join(update_counts, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "status",
            "array_join(resolved_columns, ',') AS resolved_columns",
            "coalesce(updates, 0) AS updates",
        )
    )


def unmatched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine updates that match no employee ID, with the likely cause. Update jobs drop these rows."""
    workspace = Workspace(spark, data_dir)
    unmatched_df = unmatched_with_cause(
        workspace.read("employees"),
        workspace.read("employee_updates"),
        "emp_id",
        workspace.staging,
    )
    quarantine = workspace.table("unmatched_updates").create(unmatched_df.distinct())
    return quarantine.read().select("update_id", "emp_id", "batch_id", "cause")


def conflicting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values for the same employee and timestamp, where the update ID is the only tiebreaker."""
    feed = Workspace(spark, data_dir).read("employee_updates")
    return simultaneous_conflicts(feed, EMPLOYEE_KEY, EMPLOYEE_VALUES, *FEED_ORDER)


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build salary validity periods from the feed, recovering the history that a table overwrite discards."""
    return build_validity_periods(
        Workspace(spark, data_dir).read("employee_updates"),
        EMPLOYEE_KEY,
        "salary",
        *FEED_ORDER
    )


def approx_keys_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees in the feed, per UTC month and cumulatively."""
    feed = Workspace(spark, data_dir).read("employee_updates")
    monthly_counts = distinct_keys_by_period(
        feed, "emp_id", utc_month(F.col("received_at"))
    )
    return monthly_counts.withColumnsRenamed(
        {
            "period": "feed_month",
            "rows": "update_rows",
            "keys_in_period": "keys_in_month",
        }
    )


def approx_hot_update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the feed's rows, e.g. because a sync job is looping."""
    return frequent_keys(
        Workspace(spark, data_dir).read("employee_updates"), "emp_id", HOT_KEY_FRACTION
    )
