"""Maintain a table from a stream of updates that may be late, duplicated or out of order.

Spark's state store holds the highest-precedence update per key. For each key it touches, a micro-batch emits
and applies only the update resolved over the full history, so a late, older update never overwrites a newer one.
For a partitioned table, a micro-batch rewrites only the partitions that it changes.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowmend.functions.names import column, quote_identifiers
from rowmend.operators.duplicates import earliest_per_key, drop_null_keys
from rowmend.operators.lookup import semi_join
from rowmend.operators.prepare import prepare_update
from rowmend.operators.rule import Mode, OnDuplicate, UpdateRule
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    FEED_ORDER,
    LATEST_CHANGE_RULE,
    LATEST_CORRECTION_RULE,
)
from rowmend.plans.table_update import (
    can_update_partitions,
    update_partitions,
    update_table,
)
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage
from rowmend.sources.table import Table
from rowmend.sources.versioned import VersionedTable
from rowmend.streaming.inbox import Inbox

# The columns that each job reads from its feed.
SALARY_REPORT_SCHEMA = (
    "update_id bigint, emp_id string, salary int, changed_at timestamp"
)
CHANGE_SCHEMA = f"{SALARY_REPORT_SCHEMA}, name string, department string"
CORRECTION_SCHEMA = (
    "correction_id bigint, emp_id string, pay_period date, pay_code string, amount decimal(12,2), "
    "hours_worked double, booking struct<cost_center:string,share_pct:int>, pay_tags array<string>, "
    "memo string, corrected_at timestamp"
)


def keep_updated(
    updates: DataFrame, table: Table, rule: UpdateRule, staging_dir: str | None = None
) -> DataStreamWriter:
    """Build a writer that publishes ``table`` after each micro-batch, as if all updates so far were applied at once.

    The rule must patch with the latest value per column, replace with the latest row, or replace
    with the latest value per column under a field mask. With any other rule, the result would
    depend on micro-batch boundaries.
    """
    if not _is_streamable(rule):
        raise ValueError(
            "a stream needs 'latest_per_column' to patch or to use a field mask, and 'latest' to replace"
        )
    deduped_updates, rule = prepare_update(table.read(), updates, rule)
    return _build_latest_updates_writer(
        deduped_updates,
        _build_batch_updater(table, deduped_updates, rule.for_winners(), staging_dir),
        staging_dir,
    )


def build_null_fill_writer(
    updates: DataFrame,
    table: Table,
    fills_table: VersionedTable,
    row_id_col: str,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
    staging_dir: str | None = None,
) -> DataStreamWriter:
    """Build a writer that fills nulls in ``value_col`` with the earliest value reported for the row's key.

    An earlier update that arrives late corrects a fill, so ``fills_table`` distinguishes filled rows from
    those that always had a value. It is created on the first run and tracks each row that was null at
    that time by its unique ``row_id_col``, along with the value and ``order_by`` columns of its fill.
    """
    non_null_updates = drop_null_keys(updates, [*keys, value_col]).select(
        quote_identifiers([*keys, value_col, *order_by])
    )
    if not fills_table.exists():
        null_order_cols = [
            F.lit(None).cast(non_null_updates.schema[name].dataType).alias(name)
            for name in order_by
        ]
        fills_table.create(
            table.read()
            .filter(column(value_col).isNull())
            .select(
                *quote_identifiers([row_id_col, *keys, value_col]), *null_order_cols
            )
        )

    fill_rule = UpdateRule(keys, [value_col, *order_by], Mode.REPLACE).for_winners()
    apply_fills = _build_batch_updater(
        table,
        fills_table.read(),
        UpdateRule([row_id_col], [value_col]).for_winners(),
        staging_dir,
    )

    def apply_updates(deduped_updates: DataFrame) -> None:
        update_table(fills_table, deduped_updates, fill_rule, staging_dir)
        apply_fills(semi_join(fills_table.read(), deduped_updates, keys))

    return _build_latest_updates_writer(
        earliest_per_key(non_null_updates, keys, order_by), apply_updates, staging_dir
    )


def _is_streamable(rule: UpdateRule) -> bool:
    modes = {rule.mode, *rule.column_modes.values()}
    if rule.on_duplicate is OnDuplicate.LATEST_PER_COLUMN:
        return modes <= (
            {Mode.PATCH, Mode.REPLACE} if rule.field_mask else {Mode.PATCH}
        )
    return (
        rule.on_duplicate is OnDuplicate.LATEST
        and modes == {Mode.REPLACE}
        and not rule.field_mask
    )


def _build_batch_updater(
    table: Table, deduped_updates: DataFrame, rule: UpdateRule, staging_dir: str | None
) -> Callable[[DataFrame], object]:
    update_fn = (
        update_partitions
        if can_update_partitions(table.snapshot(), deduped_updates, rule)
        else update_table
    )
    return lambda batch_df: update_fn(table, batch_df, rule, staging_dir)


def _build_latest_updates_writer(
    deduped_updates: DataFrame,
    apply_updates: Callable[[DataFrame], object],
    staging_dir: str | None,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging evaluates the stateful operator once and in full, and gives Spark the batch's actual size.
        with stage(batch_df, staging_dir) as staged_df:
            apply_updates(staged_df)

    return deduped_updates.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_patch_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the employee table, patching each column with its latest value."""
    workspace = Workspace(spark, data_dir)
    employees = workspace.working_copy("employees")
    rule = replace(LATEST_CHANGE_RULE, on_duplicate=OnDuplicate.LATEST_PER_COLUMN)
    inbox = Inbox(spark, f"{workspace.folder}/inbox", CHANGE_SCHEMA)
    writer = keep_updated(inbox.stream(), employees, rule, workspace.staging)
    inbox.backfill(workspace.read("employee_updates"), "update_id", writer)
    return employees.read()


def stream_replace_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream corrections into the payroll table, fully replacing each entry with its latest correction.

    The table is partitioned by pay period, and a micro-batch rewrites only the partitions that it changes.
    """
    workspace = Workspace(spark, data_dir)
    payroll = workspace.table("payroll_entries").create(
        workspace.read("payroll_entries"), partition_by="pay_period"
    )
    inbox = Inbox(spark, f"{workspace.folder}/inbox", CORRECTION_SCHEMA)
    writer = keep_updated(
        inbox.stream(),
        payroll,
        replace(LATEST_CORRECTION_RULE, mode=Mode.REPLACE),
        workspace.staging,
    )
    inbox.backfill(workspace.read("payroll_corrections"), "correction_id", writer)
    return payroll.read()


def stream_fill_null_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null salaries in the employee master from the change stream, and return the update id of each fill."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    fills_table = workspace.table("salary_fills")
    inbox = Inbox(spark, f"{workspace.folder}/inbox", SALARY_REPORT_SCHEMA)
    writer = build_null_fill_writer(
        inbox.stream(),
        master,
        fills_table,
        "record_id",
        EMPLOYEE_KEY,
        "salary",
        FEED_ORDER,
        workspace.staging,
    )
    inbox.backfill(workspace.read("employee_updates"), "update_id", writer)
    fill_sources = fills_table.read().select("record_id", "update_id")
    return (
        master.read()
        .select("record_id", "emp_id", "salary")
        .join(fill_sources, "record_id", "left")
    )
