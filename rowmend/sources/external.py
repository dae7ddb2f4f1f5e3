"""Externally managed tables: Spark catalog tables and data sources configured through options.

Plain files are never overwritten in place. For transactional formats, the final load is as atomic as the
format's commits. Staged data is kept until the load succeeds, so a failed load can be retried from it.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rowmend.errors import ConcurrentUpdateError, TableError
from rowmend.functions.names import quote_identifiers
from rowmend.sources.locations import PLAIN_FILE_FORMATS, TableLocation
from rowmend.sources.staging import StagedData
from rowmend.sources.table import Snapshot, Table

log = logging.getLogger(__name__)

# Format and option names of the public Spark BigQuery connector.
WAREHOUSE_FORMAT = "bigquery"
TABLE_OPTION = "table"
TEMPORARY_BUCKET_OPTION = "temporaryGcsBucket"
VIEWS_OPTION = "viewsEnabled"
VIEW_DATASET_OPTION = "materializationDataset"

OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"

# Catalogs have no atomic compare-and-swap. This lock prevents the race only between jobs in the same process.
_PUBLISH_LOCK = Lock()


@dataclass(frozen=True)
class CatalogSnapshot(Snapshot):
    """Snapshot of a catalog table. ``files`` is a JVM-side set of its input files, if the source reports them."""

    files: object


class CatalogTable(Table):
    """A table or view in the session catalog. Its schema, partitioning and bucketing are preserved.

    Plain file tables are written to a new directory before their location is switched, so a failed load leaves
    them intact. Other tables use INSERT OVERWRITE. A job retries if the table's files changed concurrently.
    A target that is bucketed by the update key is never shuffled.
    """

    def snapshot(self) -> CatalogSnapshot:
        if not self.spark.catalog.getTable(self.name).isTemporary:
            self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        array_seq = self.spark._jvm.scala.collection.immutable.ArraySeq
        return CatalogSnapshot(
            rows, array_seq.unsafeWrapArray(rows._jdf.inputFiles()).toSet()
        )

    def publish(self, staged: StagedData, base_snapshot: CatalogSnapshot) -> None:
        rows = staged.read().selectExpr(*quote_identifiers(base_snapshot.rows.columns))
        with _discard_staged_on_success(staged):
            if location := TableLocation.of(self.spark, self.name):
                with location.loaded_copy(rows) as table_copy, _PUBLISH_LOCK:
                    self._require_unchanged(base_snapshot)
                    location.switch_to(table_copy)
                return
            if self._would_keep_stale_partition(base_snapshot.rows, rows):
                raise TableError(
                    f"the update empties a partition of {self.name}; make {OVERWRITE_MODE_SETTING} static"
                )
            self._require_unchanged(base_snapshot)
            rows.write.insertInto(self.name, overwrite=True)

    def _require_unchanged(self, base_snapshot: CatalogSnapshot) -> None:
        if not self.snapshot().files.equals(base_snapshot.files):
            raise ConcurrentUpdateError(f"another job has written to {self.name}")

    def _would_keep_stale_partition(
        self, old_rows: DataFrame, new_rows: DataFrame
    ) -> bool:
        """Return whether a dynamic overwrite would skip a partition whose rows have all moved, leaving duplicates."""
        if self.spark.conf.get(OVERWRITE_MODE_SETTING).lower() != "dynamic":
            return False
        partition_columns = quote_identifiers(
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        )
        return (
            bool(partition_columns)
            and not old_rows.select(partition_columns)
            .distinct()
            .subtract(new_rows.select(partition_columns).distinct())
            .isEmpty()
        )


class ConnectorTable(Table):
    """A table accessed through a data source connector, using the same options for reads and writes."""

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        self.source_format = source_format
        self.options = dict(options)
        # The name is logged, so exclude the other options, which may contain credentials.
        super().__init__(
            spark,
            f"{source_format}:{options.get(TABLE_OPTION) or options.get('path', '')}",
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(
            self.spark.read.format(self.source_format).options(**self.options).load()
        )

    def stage(
        self, rows: DataFrame, base_snapshot: Snapshot, staging: str | None = None
    ) -> StagedData:
        self._require_writable()
        return super().stage(rows, base_snapshot, staging)

    def publish(self, staged: StagedData, base_snapshot: Snapshot) -> None:
        self._require_writable()
        with _discard_staged_on_success(staged):
            staged.read().write.format(self.source_format).options(**self.options).save(
                mode="overwrite"
            )

    def _require_writable(self) -> None:
        if self.source_format.lower() in PLAIN_FILE_FORMATS:
            raise TableError(
                f"{self.name} is plain files, which cannot be replaced safely; adopt them as a table"
            )


def warehouse_table(
    spark: SparkSession,
    project: str,
    dataset: str,
    table: str,
    bucket: str,
    view_dataset: str | None = None,
) -> ConnectorTable:
    """Return a BigQuery table that is loaded through the temporary GCS ``bucket``.

    To read a logical view, set ``view_dataset`` to a dataset in which BigQuery can materialize it. The
    connector must be on Spark's classpath.
    """
    options = {
        TABLE_OPTION: ".".join([project, dataset, table]),
        TEMPORARY_BUCKET_OPTION: bucket,
    }
    if view_dataset:
        options |= {VIEWS_OPTION: "true", VIEW_DATASET_OPTION: view_dataset}
    return ConnectorTable(spark, WAREHOUSE_FORMAT, options)


@contextmanager
def _discard_staged_on_success(staged: StagedData) -> Iterator[None]:
    try:
        yield
    except ConcurrentUpdateError:
        staged.discard()
        raise
    except Exception:
        log.error("the load failed; all the table's new rows are in %s", staged.path)
        raise
    staged.discard()
