"""Apply a long sequence of updates, each with its own mode and columns, in a single pass over the target.

For a given key and column, only two updates affect the result: the last one that *sets* the value
(a non-null patch or any replace), and the first *fill* after it. The fill applies only if the value
is null at that point. Both are found by aggregation, without iterating over batches or rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import column, quote_identifiers
from rowmend.operators.duplicates import latest_per_column, drop_null_keys
from rowmend.operators.lookup import look_up
from rowmend.operators.rule import Mode


def replay_updates(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    modes: Mapping[str, Column],
) -> DataFrame:
    """Return ``target`` with all ``updates`` applied in ``order_by`` order.

    ``modes`` maps each updatable column to an expression over the update row, which evaluates to a
    `Mode` value, or null if the row does not update that column. Updates must have the target's types.
    """
    names = list(modes)
    updates = drop_null_keys(updates, keys)
    is_set, is_fill = {}, {}
    for name, mode in modes.items():
        has_value = column(name).isNotNull()
        is_set[name] = (mode == Mode.REPLACE.value) | (
            (mode == Mode.PATCH.value) & has_value
        )
        is_fill[name] = (mode == Mode.FILL_NULL.value) & has_value

    last_sets = latest_per_column(
        updates.filter(reduce(or_, is_set.values())), keys, names, order_by, is_set
    )
    sort_key = F.struct(*quote_identifiers(order_by))
    first_fills = []
    for name in names:
        last_set_at = column("_set")[name]["source"]
        is_eligible = is_fill[name] & (last_set_at.isNull() | (sort_key > last_set_at))
        first_fills.append(
            F.min_by(column(name), F.when(is_eligible, sort_key)).alias(name)
        )
    fill_updates = look_up(
        updates.filter(reduce(or_, is_fill.values())), last_sets, keys, "_set"
    )
    net_changes = last_sets.select(
        *quote_identifiers(keys), F.struct(*quote_identifiers(names)).alias("_set")
    ).join(
        fill_updates.groupBy(quote_identifiers(keys)).agg(
            F.struct(*first_fills).alias("_fill")
        ),
        list(keys),
        "full",
    )

    def resolve_value(name: str) -> Column:
        last_set = F.col("_effect._set")[name]
        current = F.when(last_set.isNotNull(), last_set["value"]).otherwise(
            column(name)
        )
        return F.coalesce(current, F.col("_effect._fill")[name])

    return (
        look_up(target, net_changes, keys, "_effect")
        .withColumns({name: resolve_value(name) for name in names})
        .drop("_effect")
    )
