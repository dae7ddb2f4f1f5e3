"""A landing folder for Parquet files that is read as a stream and can be backfilled from a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowmend.errors import TableError
from rowmend.functions.names import column
from rowmend.operators.prepare import as_declared
from rowmend.sources.folders import FileSystem, unique_path
from rowmend.sources.staging import StagedData, stage

BACKFILL_INCREMENTS = 3

DELIVERY_ROW_GROUP_BYTES = 4 * 2**20
"""Row groups are small so that a delivery of only a few files still splits into many tasks."""


class Inbox:
    """A streaming file source. ``folder`` holds the delivered files and the checkpoint of their single consumer.

    Only the columns in ``schema`` are stored.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = FileSystem(spark, folder)
        self._delivered = f"{folder}/delivered"
        self._files.make_folder(self._delivered)

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self._delivered)
        )

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to the inbox atomically. The stream sees all its files at once, and never a partial file."""
        self._move_in(self._staged(as_declared(df, self.schema)).path)

    def drain(self, writer: DataStreamWriter) -> None:
        """Resume ``writer`` from its checkpoint, process all available data, and stop the query."""
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def backfill(
        self,
        df: DataFrame,
        arrival_col: str,
        writer: DataStreamWriter,
        num_increments: int = BACKFILL_INCREMENTS,
    ) -> None:
        """Replay ``df`` through ``writer`` in increments of roughly equal size, ordered by ``arrival_col``.

        Approximate percentiles of that column give the bounds, and the rows are copied once, without a shuffle.
        The query is stopped after each increment and resumed for the next, as it would be by a scheduler.
        """
        fractions = [i / num_increments for i in range(1, num_increments + 1)]
        bounds = df.agg(
            F.percentile_approx(column(arrival_col), fractions, 100)
        ).scalar()
        above_bound_flags = [
            F.when(column(arrival_col) > F.get(bounds, i), 1).otherwise(0)
            for i in range(num_increments - 1)
        ]
        increments_df = as_declared(df, self.schema).withColumn(
            "increment", sum(above_bound_flags, start=F.lit(0))
        )
        staged = self._staged(increments_df, partition_by="increment")
        try:
            for name in sorted(
                staged.partition_names(), key=lambda name: int(name.partition("=")[2])
            ):
                self._move_in(f"{staged.path}/{name}")
                self.drain(writer)
        finally:
            staged.discard()

    def _staged(self, df: DataFrame, partition_by: str | None = None) -> StagedData:
        return stage(
            df, f"{self.folder}/staging", partition_by, DELIVERY_ROW_GROUP_BYTES
        )

    def _move_in(self, path: str) -> None:
        if not self._files.move(path, unique_path(self._delivered, "delivery")):
            raise TableError(f"could not move {path} into {self._delivered}")
