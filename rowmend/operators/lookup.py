"""Skew-tolerant joins against a lookup table.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but silently skips this
optimization whenever it can avoid a shuffle instead: when the lookup table was just aggregated by the
join key, or when the next step groups or joins by that key again. Both are typical in this library.

These joins therefore compare ``greatest(key, key)``. It equals the key, but Spark does not recognize it
as the partitioning column of the adjacent steps. The extra shuffles move about one row per key.
No join hints are used: Spark broadcasts the lookup table only if it is below the broadcast threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import (
    quote_identifier,
    quote_identifiers,
    unique_column_name,
)

JoinKeys = Sequence[str] | Mapping[str, str]
"""Column names shared by both sides, or a mapping from columns of ``rows`` to columns of ``entries``."""


def look_up(
    rows: DataFrame,
    entries: DataFrame,
    on: JoinKeys,
    into: str,
    keep_layout: bool = False,
) -> DataFrame:
    """Left join ``entries`` as the struct column ``into``, which is null for unmatched rows.

    Join keys must be unique in ``entries``. Null keys never match. To look up several tables by the
    same key, join them first: consecutive lookups would share one partitioning that AQE cannot split.

    ``keep_layout`` avoids shuffling rows that are already bucketed by the join key. Use it unless
    the next step groups by that key.
    """
    return _join_as_struct(rows, entries, on, into, "left", keep_layout)


def look_up_all(
    rows: DataFrame,
    entries: DataFrame,
    on: JoinKeys,
    into: str,
    keep_layout: bool = False,
) -> DataFrame:
    """Like `look_up`, but allow duplicate keys in ``entries`` and return one row per match.

    AQE can split only the left side of a left join, so a hot key in ``entries`` would end up in one
    task. This uses an inner join, which can be split on both sides, and unions in the unmatched rows.
    """
    matched = _join_as_struct(rows, entries, on, into, "inner", keep_layout)
    return matched.unionByName(anti_join(rows, entries, on), allowMissingColumns=True)


def semi_join(rows: DataFrame, entries: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``entries``, which may contain duplicate keys."""
    return _join_as_struct(
        rows,
        _distinct_keys(entries, on),
        on,
        unique_column_name(rows, "_entry"),
        "left_semi",
    )


def anti_join(rows: DataFrame, entries: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is null or missing from ``entries``, which may contain duplicate keys."""
    return _join_as_struct(
        rows,
        _distinct_keys(entries, on),
        on,
        unique_column_name(rows, "_entry"),
        "left_anti",
    )


def splittable_join_key(key: str) -> str:
    """Wrap the SQL expression ``key`` so that AQE can still split skewed partitions of a join on it."""
    return f"greatest({key}, {key})"


def _join_as_struct(
    rows: DataFrame,
    entries: DataFrame,
    on: JoinKeys,
    into: str,
    how: str,
    keep_layout: bool = False,
) -> DataFrame:
    conditions = []
    for left, right in _pairs(on).items():
        left_key = (
            quote_identifier(left)
            if keep_layout
            else splittable_join_key(quote_identifier(left))
        )
        conditions.append(
            f"{left_key} = {splittable_join_key(f'{quote_identifier(into)}.{quote_identifier(right)}')}"
        )
    return rows.join(
        entries.selectExpr(f"struct(*) AS {quote_identifier(into)}"),
        F.expr(" AND ".join(conditions)),
        how,
    )


def _distinct_keys(entries: DataFrame, on: JoinKeys) -> DataFrame:
    return entries.select(quote_identifiers(_pairs(on).values())).distinct()


def _pairs(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}
