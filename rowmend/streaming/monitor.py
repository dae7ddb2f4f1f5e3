"""Streaming change feed metrics: daily counts of total, unmatched and late updates per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowmend.functions.dates import MICROS_PER_DAY, micros_between, utc_day
from rowmend.functions.values import null_safe_isin
from rowmend.operators.lookup import look_up
from rowmend.plans.conventions import EMPLOYEE_KEY
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage
from rowmend.sources.versioned import VersionedTable
from rowmend.streaming.inbox import Inbox

ARRIVAL_SCHEMA = "update_id bigint, emp_id string, changed_at timestamp, received_at timestamp, batch_id bigint"
SEEN_SCHEMA = "update_id bigint, received_day date, source_system string, unmatched boolean, late boolean"
LATE_THRESHOLD_MICROS = MICROS_PER_DAY


def build_daily_counts_writer(
    feed: DataFrame,
    batches: DataFrame,
    employees: DataFrame,
    seen_table: VersionedTable,
    counts_table: VersionedTable,
    staging_dir: str | None = None,
) -> DataStreamWriter:
    """Build a writer that maintains ``updates``, ``unmatched`` and ``late`` counts per UTC arrival day and source.

    An update may be redelivered at any time, so deduplication must retain its id indefinitely. Ids are stored
    in ``seen_table`` rather than in streaming state. Duplicates share an arrival day, and ``seen_table`` is
    partitioned by day, so a micro-batch reads, rewrites and counts only the days it contains.

    ``seen_table`` and ``employees`` use sort-merge joins, which scale to any size. Their ids compress so well that
    Spark, estimating from file size, would otherwise collect millions of them on the driver for a broadcast join.
    """
    seen_table.ensure(SEEN_SCHEMA, partition_by="received_day")
    counts_table.ensure(
        "received_day date, source_system string, updates bigint, unmatched bigint, late bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: one value per calendar day, regardless of batch size.
        day_col = F.col("received_day").cast("string")
        days = [
            day
            for (day,) in batch_df.select("received_day")
            .distinct()
            .select(day_col)
            .collect()
        ]
        snapshot = seen_table.partitions(days)
        classified_updates = _classify_updates(batch_df, batches, employees).distinct()
        new_updates = classified_updates.join(
            snapshot.rows.hint("merge"), "update_id", "left_anti"
        )
        with stage(snapshot.rows.unionByName(new_updates), staging_dir) as seen_df:
            seen_table.replace_partitions(seen_df, snapshot)
            counts_table.overwrite(
                lambda df: df.filter(~null_safe_isin(day_col, days)).union(
                    _aggregate_daily_counts(seen_df)
                )
            )

    delay_micros = micros_between(F.col("changed_at"), F.col("received_at"))
    return feed.select(
        "update_id",
        "emp_id",
        "batch_id",
        utc_day(F.col("received_at")).alias("received_day"),
        F.coalesce(delay_micros > LATE_THRESHOLD_MICROS, F.lit(False)).alias("late"),
    ).writeStream.foreachBatch(process_batch)


def _classify_updates(
    updates: DataFrame, batches: DataFrame, employees: DataFrame
) -> DataFrame:
    updates_with_source = updates.join(
        batches.select("batch_id", "source_system"), "batch_id", "left"
    )
    employee_keys = employees.select(*EMPLOYEE_KEY).distinct().hint("merge")
    return look_up(
        updates_with_source, employee_keys, EMPLOYEE_KEY, "employee"
    ).selectExpr(
        "update_id",
        "received_day",
        "coalesce(source_system, 'unlisted') AS source_system",
        "employee.emp_id IS NULL AS unmatched",
        "late",
    )


def _aggregate_daily_counts(seen_df: DataFrame) -> DataFrame:
    return seen_df.groupBy("received_day", "source_system").agg(
        F.count("*").alias("updates"),
        F.count_if("unmatched").alias("unmatched"),
        F.count_if("late").alias("late"),
    )


def stream_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into daily counts of total, unmatched and late updates, to detect faulty sources."""
    workspace = Workspace(spark, data_dir)
    batches = workspace.read("update_batches")
    employees = workspace.read("employees")
    seen_table = workspace.table("seen_updates")
    counts_table = workspace.table("update_counts")
    inbox = Inbox(spark, f"{workspace.folder}/inbox", ARRIVAL_SCHEMA)
    writer = build_daily_counts_writer(
        inbox.stream(), batches, employees, seen_table, counts_table, workspace.staging
    )
    inbox.backfill(workspace.read("employee_updates"), "update_id", writer)
    return counts_table.read()
