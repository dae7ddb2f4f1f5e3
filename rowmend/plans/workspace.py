"""Access to a directory of input tables and an isolated per-run directory for writable copies."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowmend.sources.folders import shared_folder, unique_path
from rowmend.sources.naming import qualify_table_name
from rowmend.sources.versioned import VersionedTable

RETAINED_VERSIONS = 3
"""Maximum number of versions retained per table, regardless of how often a job publishes it."""


class Workspace:
    """Inputs and outputs of one run. ``data_dir`` is read-only and holds ``<table>.parquet`` files or directories.

    All output is written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    @cached_property
    def folder(self) -> str:
        return unique_path(shared_folder(self.spark), "workspace")

    @property
    def staging(self) -> str:
        return f"{self.folder}/staging"

    def input_path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read an input table with its stored schema."""
        return self.spark.read.parquet(self.input_path(table_name))

    def table(self, table_name: str) -> VersionedTable:
        """Return a handle to a table in this workspace. The table need not exist yet."""
        return VersionedTable(
            self.spark, qualify_table_name(self.folder, table_name), RETAINED_VERSIONS
        )

    def working_copy(
        self, table_name: str, copy_name: str | None = None
    ) -> VersionedTable:
        """Create a writable copy of an input table. It shares the input's files until it is first overwritten."""
        return self.table(copy_name or table_name).adopt(self.input_path(table_name))
