"""Deduplication strategies that keep one row per key.

Each uses an aggregation rather than a window: tasks partially aggregate before the shuffle, so even a
heavily skewed key shuffles only one row per task. The ``latest`` and ``earliest`` variants also
work on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.errors import DuplicateKeyError
from rowmend.functions.names import (
    column,
    quote_identifier,
    quote_identifiers,
    unique_column_name,
)
from rowmend.functions.values import to_comparable, is_orderable
from rowmend.operators.lookup import anti_join


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, since they can never match in a join."""
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(keys))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    other_cols = _other_columns(df, [*keys, *order_by])
    row = F.struct(*quote_identifiers([*order_by, *other_cols]))
    if is_orderable(df.schema):
        latest_row = F.max(row)
    else:
        latest_row = F.max_by(row, _sort_key(df, [*order_by, *other_cols]))
    return _select_row_per_key(df, keys, latest_row)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort last."""
    other_cols = _other_columns(df, [*keys, *order_by])
    nulls_last = [
        expr for name in order_by for expr in (column(name).isNull(), column(name))
    ]
    sort_key = F.struct(*nulls_last, _sort_key(df, other_cols))
    return _select_row_per_key(
        df,
        keys,
        F.min_by(F.struct(*quote_identifiers([*order_by, *other_cols])), sort_key),
    )


def latest_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest value per key for each of ``columns``, resolved independently.

    A row sets a column if its value is not null or, when ``conditions`` is given, if that column's condition holds.
    Each column is returned as a struct of ``value`` and ``source``, the selected row's ``order_by``
    values. The struct is null if no row for the key sets the column.
    """
    source = F.struct(*quote_identifiers(order_by)).alias("source")
    agg_exprs = []
    for name in columns:
        is_set = conditions[name] if conditions else column(name).isNotNull()
        candidate = F.struct(source, column(name).alias("value"))
        if is_orderable(df.schema[name].dataType):
            latest_value = F.max(F.when(is_set, candidate))
        else:
            latest_value = F.max_by(
                candidate, F.when(is_set, _sort_key(df, [*order_by, name]))
            )
        agg_exprs.append(latest_value.alias(name))
    return df.groupBy(quote_identifiers(keys)).agg(*agg_exprs)


def consistent_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each key whose rows are all identical. Keys with conflicting rows are dropped."""
    other_cols = _other_columns(df, keys)
    values = _sort_key(df, other_cols)
    consistent_row = F.when(
        F.min(values) == F.max(values),
        F.first(F.struct(*quote_identifiers(other_cols))),
    )
    return _select_row_per_key(df, keys, consistent_row)


def disputed_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct conflicting rows for the non-null keys that `consistent_per_key` drops."""
    keyed_df = drop_null_keys(df, keys)
    return anti_join(keyed_df, consistent_per_key(keyed_df, keys), keys).distinct()


def most_common_per_key(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[Column]
) -> DataFrame:
    """Return the most frequent row for each key. Ties go to the smallest by ``tie_breakers``.

    Adds ``copies``, the key's row count, and ``variants``, its distinct row count.
    """
    other_cols = _other_columns(df, keys)
    count_col = unique_column_name(df, "_count")
    struct_col = unique_column_name(df, "_kept")
    return (
        df.groupBy(quote_identifiers(df.columns))
        .agg(F.count("*").alias(count_col))
        .groupBy(quote_identifiers(keys))
        .agg(
            F.min_by(
                F.struct(*quote_identifiers(other_cols)),
                F.struct(-column(count_col), *tie_breakers),
            ).alias(struct_col),
            F.sum(count_col).alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(*_in_original_order(df, keys, struct_col), "copies", "variants")
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if any key is duplicated. Runs one job over the key columns."""
    count_col = unique_column_name(df, "_count")
    duplicate_keys = (
        df.groupBy(quote_identifiers(keys))
        .agg(F.count("*").alias(count_col))
        .filter(column(count_col) > 1)
    )
    most_frequent = duplicate_keys.orderBy(
        column(count_col).desc(), *quote_identifiers(keys)
    ).first()
    if most_frequent is not None:
        raise DuplicateKeyError(
            {name: most_frequent[name] for name in keys}, most_frequent[count_col]
        )


def _other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.struct(
        *[to_comparable(column(name), df.schema[name].dataType) for name in columns]
    )


def _in_original_order(
    df: DataFrame, keys: Sequence[str], struct_col: str
) -> list[str]:
    return [
        (
            quote_identifier(name)
            if name in keys
            else f"{struct_col}.{quote_identifier(name)}"
        )
        for name in df.columns
    ]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    struct_col = unique_column_name(df, "_winner")
    deduped_df = (
        df.groupBy(quote_identifiers(keys))
        .agg(agg_expr.alias(struct_col))
        .filter(column(struct_col).isNotNull())
    )
    return deduped_df.selectExpr(*_in_original_order(df, keys, struct_col))
