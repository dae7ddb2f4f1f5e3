"""Patch stored totals by aggregating their detail rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.values import price_sum
from rowmend.operators.rule import OnDuplicate
from rowmend.operators.update import patch
from rowmend.plans.conventions import EMPLOYEE_KEY, LATEST_AMOUNT_RULE
from rowmend.plans.table_update import patch_table, update_table
from rowmend.plans.workspace import Workspace
from rowmend.sources.table import Table

PAY_YEAR = 2025


def correct_pay(
    payroll: Table, corrections: DataFrame, master: Table, year: int, staging: str
) -> None:
    """Correct the payroll amounts, then recompute each employee's ``ytd_pay`` from the updated payroll table.

    If a total overflows the column type, the second step fails and leaves ``master`` unchanged.
    Both steps are idempotent, so an interrupted run can safely be retried.
    """
    update_table(payroll, corrections, LATEST_AMOUNT_RULE, staging)
    totals = (
        payroll.read()
        .filter(
            F.col("pay_period").between(
                F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
            )
        )
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.sum("amount").alias("ytd_pay"))
    )
    patch_table(
        master, totals, EMPLOYEE_KEY, staging, on_duplicate=OnDuplicate.ASSUME_UNIQUE
    )


def patch_pay_totals_from_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the payroll, update each employee's yearly total in the wide table, and flag the changed records."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    old_totals = master.read().select("record_id", F.col("ytd_pay").alias("old_pay"))
    correct_pay(
        workspace.working_copy("payroll_entries"),
        workspace.read("payroll_corrections"),
        master,
        PAY_YEAR,
        workspace.staging,
    )
    return (
        master.read()
        .join(old_totals, "record_id")
        .selectExpr(
            "record_id",
            "emp_id",
            "ytd_pay",
            "ytd_pay IS DISTINCT FROM old_pay AS changed",
        )
    )


def patch_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each order's total to the sum of its line item prices. Orders with no priced line items are unchanged."""
    workspace = Workspace(spark, data_dir)
    orders = workspace.read("orders").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderpriority"
    )
    totals = (
        workspace.read("lineitem")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(price_sum(F.col("l_extendedprice")).alias("o_totalprice"))
    )
    return patch(orders, totals, ["o_orderkey"], on_duplicate=OnDuplicate.ASSUME_UNIQUE)
