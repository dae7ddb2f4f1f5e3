"""Keyed updates: join each target row to its update, then resolve each column's value by update mode.

========  ======  ======  ======  =========  =======
matched   update  target  patch   fill_null  replace
========  ======  ======  ======  =========  =======
no        -       any     target  target     target
yes       value   value   update  target     update
yes       value   null    update  update     update
yes       null    any     target  target     null
========  ======  ======  ======  =========  =======

The result preserves the target's column names, order and types.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowmend.functions.names import column, unique_column_name
from rowmend.functions.values import is_distinct_from
from rowmend.operators.evaluation import is_broadcast_join
from rowmend.operators.lookup import look_up, look_up_all
from rowmend.operators.prepare import prepare_update
from rowmend.operators.rule import Mode, OnDuplicate, UpdateRule


@dataclass(frozen=True)
class Matches:
    """Target rows joined to their updates, with methods that build column expressions over ``rows``.

    Dry runs, audit logs and the update itself share these expressions, which keeps them consistent.
    """

    rows: DataFrame
    rule: UpdateRule
    update_column: str

    @property
    def matched(self) -> Column:
        return self.offered(self.rule.keys[0]).isNotNull()

    @property
    def changed(self) -> Column:
        """Whether the update changes any value in the row."""
        return reduce(or_, map(self.changes, self.rule.columns))

    def offered(self, name: str) -> Column:
        """Return the update's value for a key, value, ordering or passthrough column, or null if unmatched."""
        return column(self.update_column, name)

    def takes_update(self, name: str, mode: Mode | None = None) -> Column:
        """Return the condition for using the update's value. ``mode`` overrides the rule's mode."""
        match Mode(mode or self.rule.column_modes[name]):
            case Mode.PATCH:
                cond = self.offered(name).isNotNull()
            case Mode.FILL_NULL:
                cond = column(name).isNull()
            case Mode.REPLACE:
                cond = self.matched
        return (
            cond & F.array_contains(self.offered(self.rule.field_mask), name)
            if self.rule.field_mask
            else cond
        )

    def new(self, name: str, mode: Mode | None = None) -> Column:
        """Return the column's updated value. Non-nullability is preserved unless the mode can write nulls."""
        update_value = F.when(self.takes_update(name, mode), self.offered(name))
        can_set_null = Mode(mode or self.rule.column_modes[name]) is Mode.REPLACE
        return (
            update_value.otherwise(column(name))
            if can_set_null
            else F.coalesce(update_value, column(name))
        )

    def changes(self, name: str, mode: Mode | None = None) -> Column:
        return is_distinct_from(
            column(name), self.new(name, mode), self.rows.schema[name].dataType
        )

    def observe(self, observation: Observation, **metrics: Column) -> "Matches":
        """Attach aggregate ``metrics`` to be computed by the next action without an extra pass."""
        observed = self.rows.observe(
            observation, *[value.alias(name) for name, value in metrics.items()]
        )
        return Matches(observed, self.rule, self.update_column)

    def result(self, extra_columns: Mapping[str, Column] | None = None) -> DataFrame:
        """Return the updated target. ``extra_columns`` adds columns or overrides existing ones."""
        values = {name: self.new(name) for name in self.rule.columns} | dict(
            extra_columns or {}
        )
        for name in self.rule.columns:
            if metadata := self.rows.schema[name].metadata:
                values[name] = values[name].alias(name, metadata=metadata)
        return self.rows.withColumns(values).drop(self.update_column)


def match_updates(
    target: DataFrame, updates: DataFrame, rule: UpdateRule, carry: Sequence[str] = ()
) -> Matches:
    """Left join the target to the updates selected by the rule. Updates with no matching target row are dropped.

    ``carry`` lists additional update columns to pass through to `Matches.offered`.
    """
    prepared, rule = prepare_update(target, updates, rule, carry)
    update_column = unique_column_name(target, "_update")
    join = look_up_all if rule.multiplies_rows else look_up
    return Matches(
        join(target, prepared, rule.keys, update_column, keep_layout=True),
        rule,
        update_column,
    )


def is_updatable(rule: UpdateRule) -> Column:
    """Return a predicate for target rows that a rule from `bind_rule` can change. Fill-only rules require a null."""
    return (
        reduce(or_, [column(name).isNull() for name in rule.columns])
        if rule.only_fills
        else F.lit(True)
    )


def match_updatable_rows(
    target: DataFrame, updates: DataFrame, rule: UpdateRule
) -> Matches:
    """Like `match_updates`, but rows that cannot change bypass a shuffle join and are returned as unmatched."""
    if not rule.only_fills:
        return match_updates(target, updates, rule)
    prepared, rule = prepare_update(target, updates, rule)
    matches = match_updates(target, prepared, rule.for_winners())
    if is_broadcast_join(matches.rows):
        return matches
    matches = match_updates(
        target.filter(is_updatable(rule)), prepared, rule.for_winners()
    )
    combined = matches.rows.unionByName(
        target.filter(~is_updatable(rule)), allowMissingColumns=True
    )
    return Matches(combined, matches.rule, matches.update_column)


def apply_update(
    target: DataFrame,
    updates: DataFrame,
    rule: UpdateRule,
    watch: Callable[[Matches], Matches] | None = None,
) -> DataFrame:
    """Return the updated ``target``. The ``watch`` callback can observe match metrics without an extra pass."""
    matches = match_updatable_rows(target, updates, rule)
    return (watch(matches) if watch else matches).result()


def patch(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Overwrite matched rows with the update's non-null values. ``options`` are `UpdateRule` fields."""
    return apply_update(target, updates, UpdateRule(keys, mode=Mode.PATCH, **options))


def fill_null(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Fill nulls in matched rows with the update's values."""
    return apply_update(
        target, updates, UpdateRule(keys, mode=Mode.FILL_NULL, **options)
    )


def replace(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Overwrite matched rows with all of the update's values, including nulls."""
    return apply_update(target, updates, UpdateRule(keys, mode=Mode.REPLACE, **options))


def apply_if_newer(
    target: DataFrame, updates: DataFrame, rule: UpdateRule, modified_at_col: str
) -> DataFrame:
    """Apply only updates strictly newer than the target row, and advance the row's modification timestamp.

    The rule's first ``order_by`` column is the update timestamp; updates where it is null are never
    applied. A row with a null ``modified_at_col`` is treated as older. Adds a boolean ``applied`` column.
    """
    if rule.on_duplicate is not OnDuplicate.LATEST:
        raise ValueError("apply_if_newer needs a rule with on_duplicate 'latest'")
    matches = match_updates(target, updates, rule)
    update_ts = matches.offered(matches.rule.order_by[0])
    target_ts = column(modified_at_col)
    is_newer = update_ts.isNotNull() & (target_ts.isNull() | (target_ts < update_ts))
    values = {name: matches.new(name) for name in matches.rule.columns} | {
        modified_at_col: update_ts
    }
    conditional_values = {
        name: F.when(is_newer, value).otherwise(column(name))
        for name, value in values.items()
    }
    return matches.result({**conditional_values, "applied": is_newer})


def derive_patch(target: DataFrame, source: DataFrame, rule: UpdateRule) -> DataFrame:
    """Return the minimal patch that has the same effect on ``target`` as patching it from ``source``.

    The result has one row per changed key, with null in the columns that need no change.
    """
    matches = match_updates(target, source, rule)
    if Mode.REPLACE in matches.rule.column_modes.values() or rule.multiplies_rows:
        raise ValueError("a patch can neither clear values nor multiply rows")
    changed_values = [
        F.first(
            F.when(matches.changes(name), matches.offered(name)), ignorenulls=True
        ).alias(name)
        for name in matches.rule.columns
    ]
    # Grouping by the target's key would force each key into a single join task, preventing skew splitting.
    keys = [matches.offered(name).alias(name) for name in matches.rule.keys]
    return matches.rows.filter(matches.changed).groupBy(keys).agg(*changed_values)
