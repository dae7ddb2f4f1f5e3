"""Build SCD Type 2 history: the validity period of each value of a column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.names import column, quote_identifiers
from rowmend.operators.duplicates import drop_null_keys
from rowmend.operators.ordered import MIN_ROWS_PER_SLICE, SLICE_COLUMN, split_hot_keys


def build_validity_periods(
    changes: DataFrame,
    keys: Sequence[str],
    value_column: str,
    changed_at: str,
    change_id: str,
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> DataFrame:
    """Convert a change feed into contiguous validity periods.

    Returns the keys, ``valid_from``, ``valid_to``, the value and a change id. Changes with a null
    key, value or timestamp are ignored, and timestamp ties are resolved by the highest change id.
    Consecutive equal values are merged into one period that takes the id of its first change.
    The last period of each key is open-ended, with a null ``valid_to``.
    """
    valid_changes = drop_null_keys(changes, [*keys, value_column, changed_at]).select(
        *quote_identifiers([*keys, value_column, change_id]),
        column(changed_at).alias("valid_from")
    )
    deduplicated = valid_changes.groupBy(*quote_identifiers(keys), "valid_from").agg(
        F.max_by(column(value_column), column(change_id)).alias(value_column),
        F.max(column(change_id)).alias(change_id),
    )
    slices = split_hot_keys(
        deduplicated, keys, ["valid_from"], valid_changes, min_rows_per_slice
    )
    periods = (
        slices.rows.withColumn(
            "_before", F.lag(column(value_column)).over(slices.window)
        )
        .filter(~F.col("_before").eqNullSafe(column(value_column)))
        .withColumn("valid_to", F.lead("valid_from").over(slices.window))
    )
    output_columns = quote_identifiers(
        [*keys, "valid_from", "valid_to", value_column, change_id]
    )
    if not slices.any_key_is_cut:
        return periods.select(output_columns)
    is_boundary = F.isnotnull(SLICE_COLUMN) & (
        F.isnull("_before") | F.isnull("valid_to")
    )
    merged = _merge_boundary_periods(
        periods.filter(is_boundary), keys, value_column, change_id
    )
    return (
        periods.filter(~is_boundary)
        .select(output_columns)
        .union(merged.select(output_columns))
    )


def _merge_boundary_periods(
    periods: DataFrame, keys: Sequence[str], value_column: str, change_id: str
) -> DataFrame:
    """Close and merge periods across slice boundaries.

    ``periods`` holds only the first and last period of each slice, so at most two rows per slice.
    """
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy("valid_from")
    is_continuation = F.isnull("_before") & F.lag(column(value_column)).over(
        window
    ).eqNullSafe(column(value_column))
    return (
        periods.withColumns(
            {
                "_starts": ~is_continuation,
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("_period", F.count_if("_starts").over(window))
        .groupBy(*quote_identifiers(keys), "_period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by(column(value_column), "valid_from").alias(value_column),
            F.min_by(column(change_id), "valid_from").alias(change_id),
        )
    )
