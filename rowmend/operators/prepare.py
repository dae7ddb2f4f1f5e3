"""Conform updates to the target's column names and types, and deduplicate them by key."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowmend.errors import SchemaMismatchError
from rowmend.functions.names import ColumnNameResolver, column, quote_identifiers
from rowmend.functions.values import (
    checked_cast,
    checked_length,
    incompatible_types_error,
)
from rowmend.operators import duplicates
from rowmend.operators.rule import Mode, OnDuplicate, UpdateRule


def prepare_update(
    target: DataFrame,
    updates: DataFrame,
    rule: UpdateRule,
    passthrough: Sequence[str] = (),
) -> tuple[DataFrame, UpdateRule]:
    """Run `conform_update`, then apply the duplicate key policy. Return the remaining rows and the bound rule."""
    conformed, rule = conform_update(target, updates, rule, passthrough)
    return _deduplicate_by_key(conformed, rule), rule


def conform_update(
    target: DataFrame,
    updates: DataFrame,
    rule: UpdateRule,
    passthrough: Sequence[str] = (),
) -> tuple[DataFrame, UpdateRule]:
    """Conform ``updates`` to the target's column names and types, dropping rows with a null in any key column.

    Returns the conformed rows and the rule from `bind_rule`. Only the columns required by the rule
    and those in ``passthrough`` are read from ``updates``.
    """
    rule = bind_rule(target, updates, rule)
    return (
        duplicates.drop_null_keys(
            _conform_columns(target, updates, rule, passthrough), rule.keys
        ),
        rule,
    )


def bind_rule(target: DataFrame, updates: DataFrame, rule: UpdateRule) -> UpdateRule:
    """Validate the rule's column names against both schemas without reading any data.

    Returns the rule with names resolved against the target, and every updated column and its mode listed explicitly.
    """
    target_names = ColumnNameResolver(target, "target")
    update_names = ColumnNameResolver(updates, "update")
    keys = list(dict.fromkeys(target_names.of_all(rule.keys)))
    order_by = [
        target_names.of(name) if name in target_names else name
        for name in update_names.of_all(rule.order_by)
    ]
    field_mask = rule.field_mask and update_names.of(rule.field_mask)
    if rule.columns is not None:
        requested = list(rule.columns)
    elif rule.mode is Mode.REPLACE:
        requested = target.columns
    else:
        requested = [
            name
            for name in updates.columns
            if name in target_names or name not in (*order_by, field_mask)
        ]
    mode_overrides = {
        target_names.of(name): mode for name, mode in rule.column_modes.items()
    }
    columns_to_update = {*target_names.of_all(requested), *mode_overrides} - set(keys)
    columns = [name for name in target.columns if name in columns_to_update]
    update_names.of_all([*keys, *columns])
    if not columns:
        raise SchemaMismatchError(
            f"the update has no column to change besides its key {', '.join(quote_identifiers(keys))}"
        )
    modes = {name: mode_overrides.get(name, rule.mode) for name in columns}
    return replace(
        rule,
        keys=keys,
        columns=columns,
        order_by=order_by,
        column_modes=modes,
        field_mask=field_mask,
    )


def as_declared(updates: DataFrame, schema: StructType) -> DataFrame:
    """Select, rename and cast columns to match ``schema``. A value that does not fit its type fails the job."""
    names = ColumnNameResolver(updates, "update").of_all(schema.names)
    return updates.select(
        *[
            _cast_to_target_field(updates, updates.schema[name], field)
            for name, field in zip(names, schema)
        ]
    )


def _conform_columns(
    target: DataFrame, updates: DataFrame, rule: UpdateRule, passthrough: Sequence[str]
) -> DataFrame:
    update_names = ColumnNameResolver(updates, "update")
    to_cast = [*rule.keys, *rule.columns]
    extras = [
        name
        for name in dict.fromkeys([*rule.order_by, rule.field_mask, *passthrough])
        if name and name not in to_cast
    ]
    return updates.select(
        *[
            _cast_to_target_field(
                updates, updates.schema[update_names.of(name)], target.schema[name]
            )
            for name in to_cast
        ],
        *[_alias_if_needed(update_names.of(name), name) for name in extras],
    )


def _cast_to_target_field(
    updates: DataFrame, source: StructField, target: StructField
) -> Column:
    if source.dataType == target.dataType:
        return checked_length(_alias_if_needed(source.name, target.name), target)
    value = checked_cast(
        column(source.name), source.dataType, target.dataType, target.name
    ).alias(target.name)
    try:
        updates.select(value)
    except AnalysisException as error:
        raise incompatible_types_error(
            target.name, source.dataType, target.dataType
        ) from error
    return checked_length(value, target)


def _alias_if_needed(source_name: str, target_name: str) -> Column:
    return (
        column(source_name)
        if source_name == target_name
        else column(source_name).alias(target_name)
    )


def _deduplicate_by_key(df: DataFrame, rule: UpdateRule) -> DataFrame:
    match rule.on_duplicate:
        case OnDuplicate.LATEST:
            return duplicates.latest_per_key(df, rule.keys, rule.order_by)
        case OnDuplicate.LATEST_PER_COLUMN:
            return _merge_latest_per_column(df, rule)
        case OnDuplicate.WITHHOLD:
            return duplicates.consistent_per_key(df, rule.keys)
        case OnDuplicate.ERROR:
            duplicates.require_unique_keys(df, rule.keys)
    return df


def _merge_latest_per_column(df: DataFrame, rule: UpdateRule) -> DataFrame:
    """Merge updates into one row per key, taking each column from the latest row that sets it."""
    set_conditions = {}
    merged = {name: column(name)["value"] for name in rule.columns}
    if rule.field_mask:
        for name, mode in rule.column_modes.items():
            in_mask = F.array_contains(column(rule.field_mask), name)
            set_conditions[name] = (
                in_mask if mode is Mode.REPLACE else in_mask & column(name).isNotNull()
            )
        merged[rule.field_mask] = F.array(
            *[F.when(column(name).isNotNull(), name) for name in rule.columns]
        )
    return duplicates.latest_per_column(
        df, rule.keys, rule.columns, rule.order_by, set_conditions
    ).withColumns(merged)
