"""Size-based join planning that avoids shuffling a large target when the deduplicated update is small.

Spark estimates an update's size from its source. A year of changes may deduplicate to a few megabytes,
but by the time adaptive query execution detects that, it has already shuffled every column of the
target. The deduplicated updates are therefore staged and measured before a large table is rewritten.
Staging also avoids rescanning the feed if an executor is lost during the rewrite.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from rowmend.functions.names import column
from rowmend.functions.values import estimate_byte_size
from rowmend.operators.evaluation import is_broadcast_join
from rowmend.operators.lookup import semi_join
from rowmend.operators.prepare import bind_rule, conform_update, prepare_update
from rowmend.operators.rule import OnDuplicate, UpdateRule
from rowmend.operators.update import (
    Matches,
    is_updatable,
    match_updatable_rows,
    match_updates,
)
from rowmend.sources.staging import StagedData, stage

log = logging.getLogger(__name__)

LARGE_TARGET_SETTING = "spark.rowmend.largeTargetBytes"
HASH_LIMIT_SETTING = "spark.rowmend.maxHashTableBytes"
BROADCAST_LIMIT_SETTING = "spark.rowmend.maxBroadcastBytes"
DEFAULT_BYTES = {
    LARGE_TARGET_SETTING: 32 * 2**20,
    HASH_LIMIT_SETTING: 128 * 2**20,
    BROADCAST_LIMIT_SETTING: 32 * 2**20,
}

HASH_ENTRY_BYTES = 48
"""Per-row overhead in a join's hash table."""

TASKS_PER_EXECUTOR = 4

MAX_LISTED_DATES = 1_000
"""Maximum number of update dates collected to the driver to build a filter. Above this, pruning is skipped."""


@contextmanager
def measured_update(
    target: DataFrame, updates: DataFrame, rule: UpdateRule, staging: str | None = None
) -> Iterator[tuple[DataFrame, UpdateRule]]:
    """Yield an equivalent update and rule for ``target``, to be applied and written inside the ``with`` block.

    The deduplicated updates are written under ``staging`` and hinted using `choose_join_strategy`. Fill-only rules
    keep just the keys with a null to fill. For a small target, the extra job is skipped and the inputs are unchanged.
    """
    if _estimated_bytes(target) < _bytes_setting(
        target.sparkSession, LARGE_TARGET_SETTING
    ):
        yield updates, rule
        return
    prepared, rule = prepare_update(target, updates, rule)
    prepared = prepared.drop(*set(rule.order_by) - {*rule.keys, *rule.columns})
    if rule.only_fills:
        prepared = semi_join(prepared, target.filter(is_updatable(rule)), rule.keys)
    staged, strategy = stage_for_join(
        prepared, staging, keys_repeat=rule.multiplies_rows
    )
    with staged as staged_updates:
        yield staged_updates.hint(strategy), rule.for_winners()


@contextmanager
def reduced_once(
    target: DataFrame, updates: DataFrame, rule: UpdateRule, staging: str | None = None
) -> Iterator[tuple[DataFrame, UpdateRule]]:
    """Deduplicate once and yield the updates and their rule for reuse by multiple shuffle joins in the block."""
    deduplicated, rule = prepare_update(target, updates, rule)
    if rule.on_duplicate is OnDuplicate.ASSUME_UNIQUE:
        yield deduplicated, rule
        return
    deduplicated, rule = conform_update(target, deduplicated, rule.for_winners())
    with stage(deduplicated, staging) as staged:
        # Force a sort-merge join, since the compressed files could look small enough to broadcast.
        yield staged.hint("merge"), rule


def stage_for_join(
    df: DataFrame, staging: str | None, keys_repeat: bool = False
) -> tuple[StagedData, str]:
    """Stage ``df`` and pick a join strategy from its observed size using `choose_join_strategy`."""
    size = Observation()
    row_bytes = estimate_byte_size(F.struct("*"), df.schema) + HASH_ENTRY_BYTES
    staged = stage(
        df.observe(size, F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")), staging
    )
    strategy = choose_join_strategy(df.sparkSession, size.get["bytes"], keys_repeat)
    log.info(
        "%s takes about %d bytes, and is joined by %s",
        staged.path,
        size.get["bytes"],
        strategy,
    )
    return staged, strategy


def is_trivial_noop(target: DataFrame, updates: DataFrame, rule: UpdateRule) -> bool:
    """Return True if a cheap check shows that the update would leave ``target`` unchanged.

    Local updates are checked for emptiness. Small deduplicated updates are compared on the rule's columns only,
    without a shuffle, stopping at the first change. Raises if the update's columns are incompatible.
    """
    rule = bind_rule(target, updates, rule)
    if updates.isLocal():
        return updates.isEmpty()
    is_small = _estimated_bytes(updates) <= _bytes_setting(
        target.sparkSession, HASH_LIMIT_SETTING
    )
    if rule.on_duplicate is not OnDuplicate.ASSUME_UNIQUE or not is_small:
        return False
    matches = match_updates(target, updates, rule)
    return (
        matches.rows.filter(matches.changed)
        if is_broadcast_join(matches.rows)
        else updates
    ).isEmpty()


def match_with_date_pruning(
    target: DataFrame, updates: DataFrame, rule: UpdateRule
) -> Matches:
    """Like `match_updatable_rows`, but rows whose date key is absent from the update also bypass a shuffle join.

    A table accumulates many periods, while an update usually touches only a few. Splitting the rows scans the
    target twice, so pruning is skipped if the update covers all of the target's dates.
    """
    prepared, rule = prepare_update(target, updates, rule)
    matches = match_updatable_rows(target, prepared, rule.for_winners())
    date_key = next(
        (
            column(name)
            for name in rule.keys
            if target.schema[name].dataType == DateType()
        ),
        None,
    )
    if date_key is None or is_broadcast_join(matches.rows):
        return matches
    conformed, _ = conform_update(target, updates, rule)
    # Collect as epoch days, since Spark supports dates beyond Python's maximum year of 9999.
    epoch_days = [
        day
        for (day,) in conformed.select(F.unix_date(date_key))
        .distinct()
        .take(MAX_LISTED_DATES + 1)
    ]
    if len(epoch_days) > MAX_LISTED_DATES:
        return matches
    in_update = date_key.isin([F.date_from_unix_date(F.lit(day)) for day in epoch_days])
    if target.filter(~in_update).isEmpty():
        return matches
    matches = match_updatable_rows(
        target.filter(in_update), prepared, rule.for_winners()
    )
    combined = matches.rows.unionByName(
        target.filter(date_key.isNull() | ~in_update), allowMissingColumns=True
    )
    return Matches(combined, matches.rule, matches.update_column)


def choose_join_strategy(
    spark: SparkSession, update_bytes: int, keys_repeat: bool
) -> str:
    """Return the cheapest join strategy that keeps each executor's share of the update within the size limit.

    ``broadcast`` avoids shuffling the target, but sends the whole update through the driver, so it has a
    separate limit. ``shuffle_hash`` shuffles the target without sorting it, and requires an update without
    key skew. ``merge`` shuffles and sorts, and works at any size.
    """
    limit = _bytes_setting(spark, HASH_LIMIT_SETTING)
    broadcast_limit = min(limit, _bytes_setting(spark, BROADCAST_LIMIT_SETTING))
    if update_bytes <= broadcast_limit and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return "broadcast"
    task_bytes = update_bytes / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if task_bytes * TASKS_PER_EXECUTOR <= limit and not keys_repeat
        else "merge"
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _bytes_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(DEFAULT_BYTES[name])))
