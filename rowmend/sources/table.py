"""Base interface for reading a table and overwriting it with data derived from its own contents.

Overwriting files that a job is still reading causes data loss, so new data is always written in full
to a staging directory before it is published.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rowmend.errors import ConcurrentUpdateError
from rowmend.sources.staging import StagedData, stage

log = logging.getLogger(__name__)

PUBLISH_ATTEMPTS = 5

PrePublishCheck = Callable[[DataFrame, DataFrame], object]
"""Validation callback that receives the existing and staged DataFrames, and raises to prevent publishing."""

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class Snapshot:
    """A table's contents at the time a job read it."""

    rows: DataFrame


class Table(ABC):
    """Base class for stored tables. ``name`` identifies the table in logs and reports."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name!r})"

    @abstractmethod
    def snapshot(self) -> Snapshot:
        """Return the current snapshot, used to compute new rows and then passed to `publish`."""

    @abstractmethod
    def publish(self, staged: StagedData, snapshot: Snapshot) -> None:
        """Replace the table's contents with the staged data, which was computed from ``snapshot``."""

    def confirm(self, snapshot: Snapshot) -> None:
        """Record a no-op run if the table tracks history. No rows are written."""

    def read(self) -> DataFrame:
        return self.snapshot().rows

    def stage(
        self, df: DataFrame, snapshot: Snapshot, staging: str | None = None
    ) -> StagedData:
        """Stage ``df`` in the layout that `publish` requires."""
        return stage(df, staging)

    def replace_rows(
        self,
        df: DataFrame,
        snapshot: Snapshot,
        staging: str | None = None,
        check: PrePublishCheck | None = None,
    ) -> None:
        """Stage, validate and publish ``df``.

        A failure during computation, staging or validation leaves the table unchanged. Staged files that
        fail ``check`` are kept for inspection.
        """
        self.check_and_publish(self.stage(df, snapshot, staging), snapshot, check)

    def check_and_publish(
        self,
        staged: StagedData,
        snapshot: Snapshot,
        check: PrePublishCheck | None = None,
    ) -> None:
        """Validate the staged data with ``check``, if provided, and publish it."""
        log.info("staged new rows for %s in %s", self.name, staged.path)
        if check:
            check(snapshot.rows, staged.read())
        self.publish(staged, snapshot)

    def retrying(self, operation: Callable[[Snapshot], Outcome]) -> Outcome:
        """Run ``operation`` on the current snapshot, retrying with a fresh one after a concurrent update."""
        for _ in range(PUBLISH_ATTEMPTS - 1):
            try:
                return operation(self.snapshot())
            except ConcurrentUpdateError:
                log.warning(
                    "%s changed while it was being updated; starting again", self.name
                )
        return operation(self.snapshot())

    def overwrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        staging: str | None = None,
        check: PrePublishCheck | None = None,
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to it, retrying on concurrent updates."""
        self.retrying(
            lambda snapshot: self.replace_rows(
                transform(snapshot.rows), snapshot, staging, check
            )
        )
