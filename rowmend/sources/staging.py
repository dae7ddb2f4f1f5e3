"""Write data to an isolated staging directory so it can be validated before publishing."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from rowmend.errors import TableError
from rowmend.functions.names import column, quote_identifier, quote_identifiers
from rowmend.functions.values import literal
from rowmend.sources.folders import FileSystem, ManagedFolder, shared_folder

# Encoding dominates the cost of rewriting a wide table. Level 1 zstd compresses about as well
# as Parquet dictionary encoding with Snappy, in much less time.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

ROW_GROUP_BYTES = 64 * 2**20
"""A row group is the smallest part of a file that a task can read."""


@dataclass(frozen=True)
class StagedData:
    """Parquet files that this run has written and not yet published.

    As a context manager, it returns the staged DataFrame and deletes the files on exit.
    """

    spark: SparkSession
    folder: ManagedFolder
    schema: StructType
    partition_by: str | None = None

    def __enter__(self) -> DataFrame:
        return self.read()

    def __exit__(self, *exc_info) -> None:
        self.discard()

    @property
    def path(self) -> str:
        return self.folder.path

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df.selectExpr(*quote_identifiers(self.schema.names))
            if self.partition_by
            else df
        )

    def partition_names(self) -> list[str]:
        """Return the names of the staged partition directories, in ``column=value`` form."""
        return self.folder.names(f"{self.path}/*=*") if self.partition_by else []

    def discard(self) -> None:
        self.folder.remove()


def stage(
    df: DataFrame,
    staging: str | None = None,
    partition_by: str | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> StagedData:
    """Write ``df`` to a new directory under ``staging``, which defaults to the shared checkpoint directory.

    Reading the data back also truncates its lineage in a way that survives executor loss, and lets
    Spark plan the next join using its actual size. Empty strings in the ``partition_by`` column are
    rejected, because Spark would read them back as null.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, staging or shared_folder(spark), "staged")
    empty_metric = None
    if partition_by and isinstance(
        df.select(column(partition_by)).schema[0].dataType, StringType | BinaryType
    ):
        empty_metric = Observation()
        df = df.observe(
            empty_metric,
            F.count(F.when(F.octet_length(column(partition_by)) == 0, True)).alias(
                "rows"
            ),
        )
    writer = df.write.options(**PARQUET_OPTIONS).option(
        "parquet.block.size", row_group_bytes
    )
    writer.parquet(folder.path, partitionBy=partition_by)
    if empty_metric and empty_metric.get["rows"]:
        folder.remove()
        raise TableError(
            f"the partition column {quote_identifier(partition_by)} cannot hold empty text"
        )
    return StagedData(spark, folder, df.schema, partition_by)


def stage_partitions(
    partitions: Mapping[object, DataFrame], staging: str, partition_by: str
) -> StagedData:
    """Like `stage`, but takes one DataFrame per value of ``partition_by``. ``partitions`` must not be empty.

    Each task writes a single file. The partition value is a literal, so Spark skips the sort before writing.
    """
    first_df = next(iter(partitions.values()))
    spark = first_df.sparkSession
    fs = FileSystem(spark, staging)
    folder = ManagedFolder(spark, staging, "staged")
    fs.make_folder(folder.path)
    for value, df in partitions.items():
        staged = stage(
            df.withColumn(partition_by, literal(value)), staging, partition_by
        )
        for name in staged.partition_names():
            if not fs.move(f"{staged.path}/{name}", f"{folder.path}/{name}"):
                raise TableError(
                    f"could not move {staged.path}/{name} into {folder.path}"
                )
        staged.discard()
    return StagedData(spark, folder, first_df.schema, partition_by)
