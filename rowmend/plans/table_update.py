"""Update a stored table of any schema: read, update, stage, validate, publish, report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from rowmend.errors import TableError
from rowmend.functions.names import column, quote_identifiers, unique_column_name
from rowmend.functions.values import null_safe_isin
from rowmend.operators.evaluation import is_broadcast_join
from rowmend.operators.lookup import anti_join
from rowmend.operators.prepare import bind_rule, conform_update
from rowmend.operators.rule import Mode, UpdateRule
from rowmend.operators.sizing import (
    match_with_date_pruning,
    measured_update,
    is_trivial_noop,
    reduced_once,
)
from rowmend.operators.update import Matches, apply_update, is_updatable, match_updates
from rowmend.operators.update_sql import apply_update_sql
from rowmend.plans.protected_table import require_unprotected_columns
from rowmend.sources.naming import TableName, open_table
from rowmend.sources.table import PrePublishCheck, Outcome, Snapshot, Table
from rowmend.sources.versioned import VersionedTable, VersionSnapshot

log = logging.getLogger(__name__)

MAX_PER_PARTITION_JOINS = 32
"""Each per-partition join costs a job and a scan of the deduplicated updates. Above this limit, one join is used."""

UPDATE_PROBE_ROWS = 256
"""Number of deduplicated updates to broadcast, regardless of update size, to find partitions certain to change."""


@dataclass(frozen=True)
class UpdateReport:
    """Row counts for a published update.

    ``written_rows`` counts all rows in the updated table, whether or not their files were rewritten. In fill
    mode, only rows with a null to fill count as matched. Task retries do not affect the counts.
    """

    table: str
    written_rows: int
    matched_rows: int
    changed_rows: int


def update_table(
    target: TableName,
    updates: DataFrame,
    rule: UpdateRule,
    staging: str | None = None,
    check: PrePublishCheck | None = None,
) -> UpdateReport:
    """Apply ``updates`` to a stored table and overwrite it via ``staging``.

    Unchanged partitions and tables keep their existing files.
    Success is logged with the row counts. Failures are logged and re-raised.
    """
    table = open_table(updates.sparkSession, target)

    def attempt_update(snapshot: Snapshot) -> dict[str, int]:
        require_unprotected_columns(snapshot, updates, rule)
        with measured_update(snapshot.rows, updates, rule, staging) as prepared_update:
            if can_update_partitions(snapshot, *prepared_update):
                partition_counts = _rewrite_partitions(
                    table, snapshot, *prepared_update, staging, check
                )
                counts = {
                    name: sum(row[name] for row in partition_counts)
                    for name in ("matched_rows", "changed_rows")
                }
                if not counts["changed_rows"]:
                    _confirm_unchanged(table, snapshot, check)
                return {"written_rows": snapshot.rows.count(), **counts}
            if is_trivial_noop(snapshot.rows, *prepared_update):
                counts = _collect_counts(match_updates(snapshot.rows, *prepared_update))
                _confirm_unchanged(table, snapshot, check)
                return counts
            return _rewrite_table(table, snapshot, *prepared_update, staging, check)

    report = UpdateReport(table.name, **_run(table, attempt_update))
    log.info("update succeeded: %s", report)
    return report


def rehearse_update(
    target: TableName, updates: DataFrame, rule: UpdateRule
) -> UpdateReport:
    """Dry-run `update_table` and return its report. Nothing is written, and only the rule's columns are read."""
    table = open_table(updates.sparkSession, target)
    snapshot = table.snapshot()
    require_unprotected_columns(snapshot, updates, rule)
    return UpdateReport(
        table.name, **_collect_counts(match_updates(snapshot.rows, updates, rule))
    )


def update_table_sql(
    target: TableName, updates: DataFrame, rule: UpdateRule, staging: str | None = None
) -> None:
    """Like `update_table`, but run the update as a Spark SQL query over the whole table."""
    table = open_table(updates.sparkSession, target)

    def attempt_update(snapshot: Snapshot) -> None:
        require_unprotected_columns(snapshot, updates, rule)
        with measured_update(snapshot.rows, updates, rule, staging) as prepared_update:
            if is_trivial_noop(snapshot.rows, *prepared_update):
                table.confirm(snapshot)
            else:
                table.replace_rows(
                    apply_update_sql(snapshot.rows, *prepared_update), snapshot, staging
                )

    _run(table, attempt_update)
    log.info("update succeeded: %s", table.name)


def patch_table(
    target: TableName,
    updates: DataFrame,
    keys: Sequence[str],
    staging: str | None = None,
    **options,
) -> bool:
    """Patch every column present in ``updates``; ``options`` are additional `UpdateRule` fields.

    Returns True for schedulers that expect a success flag. Raises on failure.
    """
    update_table(target, updates, UpdateRule(keys, mode=Mode.PATCH, **options), staging)
    return True


def replace_in_table(
    target: TableName,
    updates: DataFrame,
    keys: Sequence[str],
    staging: str | None = None,
    **options,
) -> UpdateReport:
    """Replace all non-key columns of matched rows, nulls included. ``updates`` must contain all of these columns."""
    return update_table(
        target, updates, UpdateRule(keys, mode=Mode.REPLACE, **options), staging
    )


def update_partitions(
    table: VersionedTable,
    updates: DataFrame,
    rule: UpdateRule,
    staging: str | None = None,
) -> dict[object, int]:
    """Update a partitioned table, rewriting only the partitions in which a value changes.

    A first pass finds them by reading only the key and update columns. If the partition column is part
    of the key, the scan is pruned to the partitions referenced by the update. Returns the number of
    changed rows per rewritten partition, with at most one entry per partition directory.
    """

    def attempt_update(snapshot: VersionSnapshot) -> dict[object, int]:
        if not can_update_partitions(snapshot, updates, rule):
            raise TableError(
                f"{table.name} must be partitioned by a column that the update leaves alone"
            )
        require_unprotected_columns(snapshot, updates, rule)
        with measured_update(snapshot.rows, updates, rule, staging) as prepared_update:
            partition_counts = _rewrite_partitions(
                table, snapshot, *prepared_update, staging
            )
        return {
            row.partition: row.changed_rows
            for row in partition_counts
            if row.changed_rows
        }

    changed_counts = _run(table, attempt_update)
    log.info(
        "update succeeded: %s, %d rows in %d partitions",
        table.name,
        sum(changed_counts.values()),
        len(changed_counts),
    )
    return changed_counts


def can_update_partitions(
    snapshot: Snapshot, updates: DataFrame, rule: UpdateRule
) -> bool:
    """Return whether the table is partitioned and the update neither adds rows nor moves them between partitions."""
    if (
        not isinstance(snapshot, VersionSnapshot)
        or not snapshot.version.partition_by
        or rule.multiplies_rows
    ):
        return False
    return (
        snapshot.version.partition_by
        not in bind_rule(snapshot.rows, updates, rule).columns
    )


def append_missing(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    staging: str | None = None,
) -> None:
    """Append rows whose key is not yet in the table, keeping writes to logs and lists idempotent across restarts.

    Key comparison is null-safe.
    """
    key_column = unique_column_name(rows, "_key")

    def attempt_append(snapshot: VersionSnapshot) -> None:
        incoming_rows, existing_rows = (
            df.withColumn(key_column, F.struct(*quote_identifiers(keys)))
            for df in (rows, snapshot.rows)
        )
        table.append(
            anti_join(incoming_rows, existing_rows, [key_column]).drop(key_column),
            snapshot,
            staging,
        )

    if table.exists():
        table.retrying(attempt_append)
    else:
        table.create(rows)


def _rewrite_table(
    table: Table,
    snapshot: Snapshot,
    updates: DataFrame,
    rule: UpdateRule,
    staging: str | None,
    check: PrePublishCheck | None,
) -> dict[str, int]:
    matches = match_with_date_pruning(snapshot.rows, updates, rule)
    if isinstance(snapshot, VersionSnapshot) and snapshot.version.partition_by:
        # The write shuffles, and metrics observed before a shuffle would double-count retried tasks.
        counts = _collect_counts(matches)
        staged = table.stage(matches.result(), snapshot, staging)
    else:
        observation = Observation()
        staged = table.stage(
            matches.observe(observation, **_build_count_exprs(matches)).result(),
            snapshot,
            staging,
        )
        counts = observation.get
    if counts["changed_rows"] or rule.multiplies_rows and counts["matched_rows"]:
        table.check_and_publish(staged, snapshot, check)
    else:
        staged.discard()
        _confirm_unchanged(table, snapshot, check)
    return counts


def _rewrite_partitions(
    table: VersionedTable,
    snapshot: VersionSnapshot,
    updates: DataFrame,
    rule: UpdateRule,
    staging: str | None,
    check: PrePublishCheck | None = None,
) -> list[Row]:
    """Rewrite the changed partitions and return row counts for each ``partition`` that has a match."""
    partition_column = column(snapshot.version.partition_by)
    referenced_partitions = _get_referenced_partitions(snapshot, updates, rule)
    candidates = (
        snapshot.rows
        if referenced_partitions is None
        else snapshot.rows.filter(
            null_safe_isin(partition_column, referenced_partitions)
        )
    )
    matches = match_updates(candidates, updates, rule)
    if _can_join_per_partition(
        snapshot, referenced_partitions
    ) and not is_broadcast_join(matches.rows):
        with reduced_once(
            snapshot.rows, updates, rule, staging or table.default_staging
        ) as prepared_update:
            return _rewrite_per_partition(
                table, snapshot, *prepared_update, referenced_partitions, staging, check
            )
    partition_counts = _collect_partition_counts(partition_column, matches)
    if changed_partitions := _get_changed_partitions(partition_counts):
        updated_rows = apply_update(
            snapshot.rows.filter(null_safe_isin(partition_column, changed_partitions)),
            updates,
            rule,
        )
        table.replace_partitions(
            updated_rows,
            snapshot,
            staging,
            check,
            is_shuffled=not is_broadcast_join(updated_rows),
        )
    return partition_counts


def _rewrite_per_partition(
    table: VersionedTable,
    snapshot: VersionSnapshot,
    deduplicated_updates: DataFrame,
    rule: UpdateRule,
    referenced_partitions: Sequence[object],
    staging: str | None,
    check: PrePublishCheck | None,
) -> list[Row]:
    """Like `_rewrite_partitions`, but join each partition separately, shuffling once and counting during the write.

    A single join would mix the partitions and require a second shuffle to regroup them for writing.
    One changed row is enough to require a rewrite, so a small sample of updates is used as a probe. Only
    partitions where the probe finds no change are fully counted before writing.
    """
    partition_column = column(snapshot.version.partition_by)

    def filter_partitions(values: Sequence[object]) -> list[DataFrame]:
        return [
            df.filter(null_safe_isin(partition_column, values))
            for df in (snapshot.rows, deduplicated_updates)
        ]

    target_rows, update_rows = filter_partitions(referenced_partitions)
    changed_partitions = _get_changed_partitions(
        _collect_partition_counts(
            partition_column,
            match_updates(
                target_rows, F.broadcast(update_rows.limit(UPDATE_PROBE_ROWS)), rule
            ),
        )
    )
    remaining_partitions = [
        value for value in referenced_partitions if value not in changed_partitions
    ]
    remaining_counts = (
        _collect_partition_counts(
            partition_column,
            match_updates(*filter_partitions(remaining_partitions), rule),
        )
        if remaining_partitions
        else []
    )
    observations = {
        value: Observation()
        for value in [*changed_partitions, *_get_changed_partitions(remaining_counts)]
    }
    if rows_by_partition := {
        value: apply_update(
            *filter_partitions([value]),
            rule,
            partial(_observe_counts, observations[value]),
        )
        for value in observations
    }:
        table.replace_partitions(rows_by_partition, snapshot, staging, check)
    unchanged_counts = [row for row in remaining_counts if not row.changed_rows]
    return unchanged_counts + [
        Row(partition=value, **observation.get)
        for value, observation in observations.items()
    ]


def _can_join_per_partition(
    snapshot: VersionSnapshot, referenced_partitions: Sequence[object] | None
) -> bool:
    """Return whether per-partition joins apply. Each value must map to one directory; float 0.0 also matches -0.0."""
    data_type = (
        snapshot.rows.select(column(snapshot.version.partition_by)).schema[0].dataType
    )
    is_exact_type = isinstance(data_type, DateType | IntegralType | StringType)
    return (
        is_exact_type
        and bool(referenced_partitions)
        and len(referenced_partitions) <= MAX_PER_PARTITION_JOINS
    )


def _confirm_unchanged(
    table: Table, snapshot: Snapshot, check: PrePublishCheck | None
) -> None:
    if check:
        check(snapshot.rows, snapshot.rows)
    table.confirm(snapshot)


def _build_count_exprs(matches: Matches) -> dict[str, Column]:
    # Avoid count_if: in an observation, it makes Spark copy every row an extra time.
    return {
        "written_rows": F.count("*"),
        "matched_rows": F.count(
            F.when(matches.matched & is_updatable(matches.rule), True)
        ),
        "changed_rows": F.count(F.when(matches.changed, True)),
    }


def _collect_counts(matches: Matches) -> dict[str, int]:
    return (
        matches.rows.agg(
            *[expr.alias(name) for name, expr in _build_count_exprs(matches).items()]
        )
        .first()
        .asDict()
    )


def _collect_partition_counts(partition_column: Column, matches: Matches) -> list[Row]:
    count_exprs = [
        expr.alias(name) for name, expr in _build_count_exprs(matches).items()
    ]
    return (
        matches.rows.filter(matches.matched)
        .groupBy(partition_column.alias("partition"))
        .agg(*count_exprs)
        .collect()
    )


def _observe_counts(seen: Observation, matches: Matches) -> Matches:
    return matches.observe(seen, **_build_count_exprs(matches))


def _get_changed_partitions(partition_counts: Sequence[Row]) -> list[object]:
    return [row.partition for row in partition_counts if row.changed_rows]


def _get_referenced_partitions(
    snapshot: VersionSnapshot, updates: DataFrame, rule: UpdateRule
) -> list[object] | None:
    """Return the update's partition values, or None if they are not in the key or outnumber the table's partitions."""
    partition_by = snapshot.version.partition_by
    num_partitions = len(snapshot.version.folders)
    conformed_updates, rule = conform_update(snapshot.rows, updates, rule)
    if partition_by not in rule.keys:
        return None
    referenced_partitions = [
        value
        for (value,) in conformed_updates.select(column(partition_by))
        .distinct()
        .take(num_partitions + 1)
    ]
    return (
        None if len(referenced_partitions) > num_partitions else referenced_partitions
    )


def _run(table: Table, attempt: Callable[[Snapshot], Outcome]) -> Outcome:
    try:
        return table.retrying(attempt)
    except Exception as error:
        log.error("update of %s failed: %s", table.name, error)
        raise
