"""Apply a change feed incrementally in monthly batches that can be interrupted and resumed at any point."""

import calendar
import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.dates import utc_month, utc_month_bounds
from rowmend.operators.duplicates import latest_per_key, drop_null_keys
from rowmend.operators.sizing import measured_update
from rowmend.operators.update import match_updates
from rowmend.plans.conventions import EMPLOYEE_KEY, FEED_ORDER, LATEST_SALARY_RULE
from rowmend.plans.protected_table import require_unprotected_columns
from rowmend.plans.workspace import Workspace
from rowmend.sources.inline import inline_rows
from rowmend.sources.versioned import VersionedTable, VersionSnapshot

log = logging.getLogger(__name__)

PROGRESS_METADATA_KEY = "monthly_salary_runs"
RUN_METRICS = ("updates", "new_winners", "changed_rows", "salary_total")
LATEST_UPDATE_COLUMNS = (*EMPLOYEE_KEY, "salary", *FEED_ORDER, "received_at")


class MonthlySalaryRuns:
    """Patches salaries incrementally, one UTC arrival month at a time.

    The ``winners`` state table stores the latest update per employee, so a late-arriving older change
    cannot overwrite it. Each run first upserts its month into that table, which is idempotent.
    It then publishes the target and its progress metadata atomically.
    """

    def __init__(
        self,
        target: VersionedTable,
        state_table: VersionedTable,
        staging: str | None = None,
    ):
        self.target = target
        self.winners = state_table
        self.staging = staging

    def catch_up(self, feed: DataFrame, complete_until: date) -> None:
        """Process, in order, every complete month of ``feed`` after the last processed one.

        ``complete_until`` is the last UTC day for which the feed contains all arrivals. Months are never
        reprocessed, so a month that ends after that day is deferred to a later call.
        """
        require_unprotected_columns(self.target.snapshot(), feed, LATEST_SALARY_RULE)
        received_at = F.col("received_at")
        if completed_runs := self._finished():
            _, watermark = utc_month_bounds(date.fromisoformat(max(completed_runs)))
            feed = feed.filter(received_at >= watermark)
        valid_updates = drop_null_keys(feed, [*EMPLOYEE_KEY, "salary"]).select(
            *LATEST_UPDATE_COLUMNS
        )
        self.winners.ensure(valid_updates.schema)
        monthly_counts = feed.groupBy(utc_month(received_at)).agg(
            F.count_distinct("update_id")
        )
        for month, update_count in sorted(monthly_counts.collect()):
            if (
                month.replace(day=calendar.monthrange(month.year, month.month)[1])
                > complete_until
            ):
                log.info("the month of %s is still open, so its updates wait", month)
                break
            self._run(month, valid_updates, update_count)

    def history(self) -> DataFrame:
        """Return each completed run's month, update count, ids with a new latest update, changed rows, salary total."""
        runs = [
            (date.fromisoformat(month), *[counts[name] for name in RUN_METRICS])
            for month, counts in sorted(self._finished().items())
        ]
        schema = ", ".join(
            ["run_month date", *[f"{name} bigint" for name in RUN_METRICS]]
        )
        return inline_rows(self.target.spark, runs, schema)

    def _finished(self) -> dict[str, dict[str, int]]:
        return self.target.version().notes.get(PROGRESS_METADATA_KEY, {})

    def _run(self, month: date, valid_updates: DataFrame, update_count: int) -> None:
        start, end = utc_month_bounds(month)
        received_at = F.col("received_at")
        metrics = Observation()
        in_month = (received_at >= start) & (received_at < end)
        state = self.winners.snapshot()
        latest = latest_per_key(
            valid_updates.filter(in_month).unionByName(state.rows),
            EMPLOYEE_KEY,
            FEED_ORDER,
        )
        self.winners.replace_rows(
            latest.observe(metrics, F.count_if(in_month).alias("new_winners")),
            state,
            self.staging,
        )
        new_updates = self.winners.read().filter(in_month)
        counts = {"updates": update_count, **metrics.get}
        self.target.retrying(
            lambda snapshot: self._publish(snapshot, new_updates, month, counts)
        )
        log.info("finished the salary run of %s for %s", month, self.target.name)

    def _publish(
        self,
        snapshot: VersionSnapshot,
        new_updates: DataFrame,
        month: date,
        counts: dict[str, int],
    ) -> None:
        metrics = Observation()
        with measured_update(
            snapshot.rows, new_updates, LATEST_SALARY_RULE.for_winners(), self.staging
        ) as update:
            matches = match_updates(snapshot.rows, *update)
            observed = matches.observe(
                metrics,
                changed_rows=F.count_if(matches.changed),
                salary_total=F.coalesce(F.sum(matches.new("salary")), F.lit(0)),
            )
            staged = self.target.stage(observed.result(), snapshot, self.staging)
        progress = snapshot.version.notes.get(PROGRESS_METADATA_KEY, {}) | {
            month.isoformat(): counts | metrics.get
        }
        self.target.publish(staged, snapshot, {PROGRESS_METADATA_KEY: progress})


def incremental_patch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch employee salaries in monthly batches from a complete feed, and return the metrics for each run."""
    workspace = Workspace(spark, data_dir)
    runs = MonthlySalaryRuns(
        workspace.working_copy("employees"),
        workspace.table("salary_winners"),
        workspace.staging,
    )
    runs.catch_up(workspace.read("employee_updates"), complete_until=date.max)
    return runs.history()
