"""Overwrite a file-based catalog table by switching its location to a new directory."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rowmend.errors import TableError
from rowmend.functions.names import column, quote_identifier, string_literal
from rowmend.sources.folders import ManagedFolder
from rowmend.sources.versioned import NULL_PARTITION

log = logging.getLogger(__name__)

# Non-transactional formats: an overwrite deletes the old files before it writes new ones.
PLAIN_FILE_FORMATS = ("avro", "csv", "hive", "json", "orc", "parquet", "text", "xml")


class TableLocation:
    """The storage location of a table and its partitions in the session catalog."""

    def __init__(self, spark: SparkSession, database: str, table: str):
        self._spark = spark
        self._database = database
        self._table = table
        self.name = f"{quote_identifier(database)}.{quote_identifier(table)}"
        session_state = spark._jsparkSession.sessionState()
        (
            self._catalog,
            self._id,
        ) = session_state.catalog(), session_state.sqlParser().parseTableIdentifier(
            self.name
        )
        self._is_adopted = False

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> Self | None:
        """Return the location of ``name``, or None if it is not a plain file-based table in the session catalog."""
        metadata = spark.catalog.getTable(name)
        if metadata.catalog != "spark_catalog" or metadata.tableType not in (
            "MANAGED",
            "EXTERNAL",
        ):
            return None
        table = cls(spark, metadata.database, metadata.name)
        provider = table._definition().provider()
        return (
            table
            if provider.isDefined() and provider.get().lower() in PLAIN_FILE_FORMATS
            else None
        )

    @property
    def folder(self) -> str:
        return unquote(self._definition().location().toString()).rstrip("/")

    @contextmanager
    def loaded_copy(self, df: DataFrame) -> Iterator["TableLocation"]:
        """Yield a temporary staging table with the same definition, loaded with ``df`` in a new sibling directory."""
        self._require_no_empty_partition_value(df)
        folder = ManagedFolder(self._spark, self.folder.rpartition("/")[0], self._table)
        staging_table = TableLocation(
            self._spark, self._database, f"rowmend_{uuid.uuid4().hex}"
        )
        self._spark.sql(
            f"CREATE TABLE {staging_table.name} LIKE {self.name} LOCATION {string_literal(folder.path)}"
        )
        try:
            folder.make_folder(folder.path)
            df.write.insertInto(staging_table.name)
            yield staging_table
        finally:
            self._spark.sql(f"DROP TABLE {staging_table.name}")
            if not staging_table._is_adopted:
                folder.remove()

    def switch_to(self, staging_table: "TableLocation") -> None:
        """Point this table at the staging table's files in one catalog call. Old files are kept for active readers.

        Missing partitions are first added to both tables as empty partitions, so one call can relocate them all.
        """
        old_location = self.folder
        stale_partitions = set()
        staging_table._is_adopted = True
        if (
            self._definition().tracksPartitionsInCatalog()
            and self._definition().partitionColumnNames().nonEmpty()
        ):
            old_partitions = self._partitions()
            new_partitions = staging_table._partitions()
            stale_partitions = old_partitions - new_partitions
            for table, missing in (
                (self, new_partitions - old_partitions),
                (staging_table, stale_partitions),
            ):
                if missing:
                    self._spark.sql(f"ALTER TABLE {table.name} ADD {' '.join(missing)}")
            no_filter = self._spark._jvm.scala.Option.empty()
            self._catalog.alterPartitions(
                self._id, self._catalog.listPartitions(staging_table._id, no_filter)
            )
        self._spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {string_literal(staging_table.folder)}"
        )
        if stale_partitions:
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(stale_partitions)}"
            )
        self._spark.catalog.refreshTable(self.name)
        log.info(
            "%s now lies in %s, and no longer needs %s",
            self.name,
            staging_table.folder,
            old_location,
        )

    def _require_no_empty_partition_value(self, df: DataFrame) -> None:
        """Reject empty strings in partition columns, because Spark would read them back as null."""
        for field in self._spark.catalog.listColumns(self.name):
            if (
                field.isPartition
                and not df.filter(column(field.name).cast("string") == "").isEmpty()
            ):
                raise TableError(
                    f"the partition column {quote_identifier(field.name)} cannot hold empty text"
                )

    def _definition(self):
        return self._catalog.getTableMetadata(self._id)

    def _partitions(self) -> set[str]:
        """Return a SQL PARTITION clause for each of the table's partitions."""
        return {
            _partition_clause(path)
            for (path,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }


def _partition_clause(path: str) -> str:
    pairs = [map(unquote, part.split("=")) for part in path.split("/")]
    assignments = [
        f"{quote_identifier(name)} = {'NULL' if value == NULL_PARTITION else string_literal(value)}"
        for name, value in pairs
    ]
    return f"PARTITION ({', '.join(assignments)})"
