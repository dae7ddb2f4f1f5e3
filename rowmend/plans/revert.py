"""Revert an earlier table version while preserving all changes published after it."""

import logging
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import (
    ColumnNameResolver,
    column,
    quote_identifier,
    quote_identifiers,
)
from rowmend.functions.values import is_distinct_from
from rowmend.operators.duplicates import require_unique_keys
from rowmend.operators.rule import Mode, UpdateRule
from rowmend.operators.sizing import measured_update
from rowmend.operators.update import apply_update
from rowmend.plans.protected_table import (
    require_same_key_version,
    require_unprotected_columns,
)
from rowmend.sources.versioned import VersionedTable, VersionSnapshot

log = logging.getLogger(__name__)

_RESTORED = "_restored"


def revert_version(
    table: VersionedTable,
    version: int,
    row_id: str,
    columns: Sequence[str],
    staging: str | None = None,
    later_runs: Sequence[tuple[DataFrame, UpdateRule]] = (),
) -> None:
    """Publish a new version that restores the values in ``columns`` that ``version`` overwrote.

    Unlike a rollback, this preserves later runs: a value is restored only if it still equals what that
    version wrote. Snapshots cannot show that a later run wrote the same value again, so pass those runs'
    updates and rules as ``later_runs``, in order, to preserve such values.

    ``row_id`` must be stable across versions. Raises if it has duplicates, or if the key version of an
    encrypted column being reverted has changed.
    """
    previous_snapshot = table.snapshot(version - 1)
    bad_snapshot = table.snapshot(version)
    row_id, *columns = ColumnNameResolver(bad_snapshot.rows, "table").of_all(
        [row_id, *columns]
    )
    rule = UpdateRule(
        [row_id], columns, Mode.REPLACE, field_mask=_RESTORED
    ).for_winners()
    for run in later_runs:
        require_unprotected_columns(previous_snapshot, *run)

    def attempt_revert(current_snapshot: VersionSnapshot) -> None:
        require_same_key_version(
            [previous_snapshot, bad_snapshot, current_snapshot], [row_id, *columns]
        )
        with ExitStack() as stack:
            replayed_df = previous_snapshot.rows
            for run in later_runs:
                measured_run = stack.enter_context(
                    measured_update(replayed_df, *run, staging)
                )
                replayed_df = apply_update(replayed_df, *measured_run)
            version_dfs = [replayed_df, bad_snapshot.rows, current_snapshot.rows]
            for df in version_dfs:
                require_unique_keys(df, [row_id])
            with measured_update(
                current_snapshot.rows,
                _get_values_to_restore(*version_dfs, row_id, columns),
                rule,
                staging,
            ) as update:
                table.replace_rows(
                    apply_update(current_snapshot.rows, *update),
                    current_snapshot,
                    staging,
                )

    table.retrying(attempt_revert)
    log.info("reverted version %d of %s", version, table.name)


def _get_values_to_restore(
    before_df: DataFrame,
    after_df: DataFrame,
    current_df: DataFrame,
    row_id: str,
    columns: list[str],
) -> DataFrame:
    """Return the old values and a field mask for each row to restore. Only ``columns`` are read and shuffled."""

    def select_as_struct(df: DataFrame, alias: str) -> DataFrame:
        # Force a sort-merge join: Spark underestimates a narrow projection of a wide table and would broadcast it via the driver.
        return df.select(
            column(row_id).alias("id"),
            F.struct(*quote_identifiers(columns)).alias(alias),
        ).hint("merge")

    mask_exprs = []
    for name in columns:
        old = column("before", name)
        written = column("after", name)
        current = column("now", name)
        data_type = after_df.schema[name].dataType
        mask_exprs.append(
            F.when(
                is_distinct_from(old, written, data_type)
                & ~is_distinct_from(written, current, data_type),
                name,
            )
        )
    return (
        select_as_struct(before_df, "before")
        .join(select_as_struct(after_df, "after"), "id")
        .join(select_as_struct(current_df, "now"), "id")
        .select(
            F.col("id").alias(row_id), "before.*", F.array(*mask_exprs).alias(_RESTORED)
        )
        .filter(f"array_max({quote_identifier(_RESTORED)}) IS NOT NULL")
    )
