"""Apply corrections to payroll entries, keyed by employee, pay period and pay code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.rule import OnDuplicate
from rowmend.operators.update import apply_update
from rowmend.plans.conventions import (
    CORRECTION_ORDER,
    LATEST_AMOUNT_RULE,
    LATEST_CORRECTION_RULE,
    PAYROLL_KEY,
)
from rowmend.plans.table_update import replace_in_table, update_partitions
from rowmend.plans.workspace import Workspace
from rowmend.sources.inline import inline_rows


def replace_on_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each payroll entry's values with its latest correction, including nulls, and overwrite the table."""
    workspace = Workspace(spark, data_dir)
    payroll = workspace.working_copy("payroll_entries")
    corrections = workspace.read("payroll_corrections")
    replace_in_table(
        payroll.name,
        corrections,
        PAYROLL_KEY,
        workspace.staging,
        on_duplicate=OnDuplicate.LATEST,
        order_by=CORRECTION_ORDER,
    )
    return payroll.read()


def patch_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch payroll entries with their latest corrections. Structs and arrays are replaced whole, not merged."""
    workspace = Workspace(spark, data_dir)
    return apply_update(
        workspace.read("payroll_entries"),
        workspace.read("payroll_corrections"),
        LATEST_CORRECTION_RULE,
    )


def overwrite_touched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct amounts in a payroll table partitioned by pay period, overwriting only the changed partitions.

    Returns one row per period with its row count, total amount, changed row count and whether it was rewritten.
    """
    workspace = Workspace(spark, data_dir)
    payroll = workspace.table("payroll_entries").create(
        workspace.read("payroll_entries"), partition_by="pay_period"
    )
    changed_row_counts = update_partitions(
        payroll,
        workspace.read("payroll_corrections"),
        LATEST_AMOUNT_RULE,
        workspace.staging,
    )
    rewritten_partitions = inline_rows(
        spark, list(changed_row_counts.items()), "period date, changed_rows bigint"
    )
    period_totals = (
        payroll.read()
        .groupBy("pay_period")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.col("amount").cast("decimal(18,2)")).alias("amount_total"),
        )
    )
    return period_totals.join(
        rewritten_partitions, F.expr("pay_period <=> period"), "left"
    ).selectExpr(
        "pay_period",
        "row_count",
        "coalesce(changed_rows, 0) AS changed_rows",
        "changed_rows IS NOT NULL AS rewritten",
        "amount_total",
    )
