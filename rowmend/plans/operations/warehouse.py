"""Patch employee tables in a warehouse, where the targets and the change feed may be in different datasets."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.names import quote_identifier
from rowmend.operators.duplicates import latest_per_key, drop_null_keys
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    EMPLOYEE_VALUES,
    FEED_ORDER,
    LATEST_CHANGE_RULE,
    RECORD_SUMMARY_COLUMNS,
)
from rowmend.plans.staff.overwrites import patch_employees
from rowmend.plans.table_update import UpdateReport, update_table
from rowmend.plans.workspace import Workspace
from rowmend.sources.external import warehouse_table
from rowmend.sources.naming import TableName, open_table
from rowmend.sources.staging import stage


def patch_cloud_employees(
    spark: SparkSession,
    target: str,
    feed: str,
    bucket: str,
    view_dataset: str | None,
    staging: str,
) -> UpdateReport:
    """Patch a cloud table from a table or view, each named ``project.dataset.table``, loading through ``bucket``."""
    target_table = warehouse_table(spark, *_parse_table_reference(target), bucket)
    feed_table = warehouse_table(
        spark, *_parse_table_reference(feed), bucket, view_dataset
    )
    return patch_employees(spark, target_table, feed_table, staging)


def patch_employee_tables(
    spark: SparkSession, targets: Sequence[TableName], feed: TableName, staging: str
) -> list[UpdateReport]:
    """Patch multiple tables, given by fully qualified name, reading the change feed only once."""
    updates = (
        open_table(spark, feed)
        .read()
        .select(*EMPLOYEE_KEY, *EMPLOYEE_VALUES, *FEED_ORDER)
    )
    with stage(
        latest_per_key(drop_null_keys(updates, EMPLOYEE_KEY), EMPLOYEE_KEY, FEED_ORDER),
        staging,
    ) as latest_updates:
        return [
            update_table(target, latest_updates, LATEST_CHANGE_RULE, staging)
            for target in targets
        ]


def patch_across_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the ``staff`` tables in two datasets from the ``staff`` table in a third, and return their union."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "directory": "employees",
        "hr": "employee_master",
        "feed": "employee_updates",
    }
    directory, hr, feed = [
        workspace.working_copy(table, f"{dataset}/staff").name
        for dataset, table in sources.items()
    ]
    patch_employee_tables(spark, [directory, hr], feed, workspace.staging)
    hr_df = (
        open_table(spark, hr)
        .read()
        .select(F.lit("hr").alias("dataset_name"), *RECORD_SUMMARY_COLUMNS)
    )
    directory_df = (
        open_table(spark, directory)
        .read()
        .withColumn("dataset_name", F.lit("directory"))
    )
    return hr_df.unionByName(directory_df, allowMissingColumns=True).select(
        hr_df.columns
    )


def update_remote_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch a warehouse table from a warehouse view, using the session catalog as the warehouse.

    Unlike `patch_cloud_employees`, this needs no connector or network access. It creates a temporary
    dataset with a copy of the employee table and a view of the feed, then loads the patch through a
    staging directory. The dataset is dropped afterwards, but the table's data files are retained.
    """
    workspace = Workspace(spark, data_dir)
    dataset = f"rowmend_{uuid.uuid4().hex}"
    target = f"{dataset}.employees"
    feed = f"{dataset}.employee_updates"
    spark.sql(
        f"CREATE DATABASE {dataset} LOCATION {{location}}",
        location=f"{workspace.folder}/dataset",
    )
    try:
        workspace.read("employees").write.saveAsTable(
            target, "parquet", path=f"{workspace.folder}/employees"
        )
        spark.sql(
            f"CREATE VIEW {feed} AS SELECT * FROM parquet.{quote_identifier(workspace.input_path('employee_updates'))}"
        )
        patch_employees(spark, target, feed, f"{workspace.folder}/bucket")
        return spark.table(target)
    finally:
        spark.sql(f"DROP DATABASE {dataset} CASCADE")


def _parse_table_reference(reference: str) -> list[str]:
    if len(parts := reference.rsplit(".", 2)) < 3:
        raise ValueError(f"expected project.dataset.table, got {reference!r}")
    return parts
