"""Intermediate tables staged in shared storage so that they survive executor loss."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowmend.sources.staging import StagedData, stage

MAX_BROADCAST_ROWS = 250_000
"""With a few numeric columns, this many rows take about 32 MB in a join's hash table."""

_ROW_GROUP_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SavedTable:
    """A staged table with the row count and ``total`` metric observed during the write."""

    staged: StagedData
    rows: DataFrame
    count: int
    total: int

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, else a merge hint. Assumes a few numeric columns."""
        return self.rows.hint(
            "broadcast" if self.count <= MAX_BROADCAST_ROWS else "merge"
        )


def save(df: DataFrame, total: Column | None = None) -> SavedTable:
    """Write ``df`` to shared storage and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    observation = Observation()
    total_expr = F.sum(F.lit(0) if total is None else total.cast("long"))
    observed_df = df.observe(
        observation, F.count("*").alias("count"), total_expr.alias("total")
    )
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        staged = stage(observed_df, row_group_bytes=_ROW_GROUP_BYTES)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return SavedTable(
        staged, staged.read(), observation.get["count"], observation.get["total"] or 0
    )


class ScratchSpace(ExitStack):
    """Context manager for temporary tables that are deleted on exit."""

    def save(self, df: DataFrame, total: Column | None = None) -> SavedTable:
        saved = save(df, total)
        self.callback(saved.staged.discard)
        return saved
