"""Skew-tolerant window operations that spread hot keys across tasks.

A window partitioned by key sorts all rows of a key in a single task. This module first splits each hot
key into *slices*, contiguous ranges of its sort order. Windows run per slice, and a few rows per slice
propagate the result across slice boundaries. Split points are chosen by sampling, which affects load
balancing but never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowmend.functions.names import column, quote_identifiers
from rowmend.operators.duplicates import drop_null_keys
from rowmend.operators.evaluation import with_pushdown_barrier
from rowmend.operators.lookup import look_up

SLICE_COLUMN = "_slice"
MIN_ROWS_PER_SLICE = 20_000
MAX_SLICES = 8_192
SAMPLED_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class SlicedFrame:
    """Rows with `SLICE_COLUMN`, a slice number that increases with the sort order and is null for unsplit keys."""

    rows: DataFrame
    window: WindowSpec
    any_key_is_cut: bool


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> SlicedFrame:
    """Split hot keys into slices. Rows that tie on ``order_by`` stay in one slice; keys must not be null.

    ``sample_from`` is an optional DataFrame to sample instead of ``df``: similarly distributed but cheaper to read.
    """
    sort_key = F.struct(*quote_identifiers(order_by))
    window = Window.partitionBy(*quote_identifiers(keys), SLICE_COLUMN).orderBy(
        *quote_identifiers(order_by)
    )
    source = (df if sample_from is None else sample_from).select(
        *quote_identifiers(keys), sort_key.alias("_position")
    )
    split_points = _sample_split_points(source, keys, min_rows_per_slice)
    if not split_points:
        return SlicedFrame(
            df.withColumn(SLICE_COLUMN, F.lit(None).cast("int")),
            window,
            any_key_is_cut=False,
        )

    # Safe to broadcast: the number of split points is bounded by MAX_SLICES regardless of input size.
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(split_points)), list(keys), "left"
    )
    sliced = _with_slice_number(
        joined.withColumn("_position", sort_key), max(map(len, split_points["_cuts"]))
    )
    return SlicedFrame(
        sliced.select(*quote_identifiers(df.columns), SLICE_COLUMN),
        window,
        any_key_is_cut=True,
    )


def _with_slice_number(df: DataFrame, max_split_points: int) -> DataFrame:
    """Add the slice number, using binary search to count the split points in ``_cuts`` at or before ``_position``."""
    df = df.withColumn("_passed", F.expr("IF(_cuts IS NULL, NULL, 0)"))
    for step in reversed([2**power for power in range(max_split_points.bit_length())]):
        next_index_sql = (
            f"_passed + IF(get(_cuts, _passed + {step - 1}) <= _position, {step}, 0)"
        )
        df = df.withColumn("_passed", F.expr(next_index_sql))
    # Each step references the previous one twice, so a pushed-down predicate would double in size at every step.
    return with_pushdown_barrier(df, **{SLICE_COLUMN: F.col("_passed")})


def _sample_split_points(
    positions: DataFrame, keys: Sequence[str], min_rows_per_slice: int
) -> pa.Table | None:
    """Return the sorted split points of each hot key, up to roughly ``MAX_SLICES`` in total.

    The sampling fraction decreases as the input grows, so the sample size is bounded too. Split points
    are collected to the driver so that every branch of the plan and every task retry sees the same values.
    """
    row_count = positions.count()
    rows_per_slice = max(min_rows_per_slice, row_count / MAX_SLICES)
    if row_count <= rows_per_slice:
        return None
    fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    stride = min(SAMPLED_ROWS_PER_SLICE, int(rows_per_slice))
    sorted_sample = F.sort_array(F.collect_list("_position"))
    return (
        positions.sample(fraction, seed=0)
        .groupBy(quote_identifiers(keys))
        .agg(
            F.filter(
                sorted_sample, lambda _, index: (index > 0) & (index % stride == 0)
            ).alias("_cuts")
        )
        .filter(F.size("_cuts") > 0)
        .toArrow()
    )


def with_running_total(
    slices: SlicedFrame, keys: Sequence[str], weight: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the cumulative sum of ``weight`` per key up to and including the current row.

    A weight of 1 gives 1-based row numbers within each key.
    """
    running_total = F.sum(weight).over(
        slices.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = slices.rows.withColumn(output_column, running_total)
    if not slices.any_key_is_cut:
        return df.drop(SLICE_COLUMN)
    offset_window = (
        Window.partitionBy(*quote_identifiers(keys))
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        slices.rows.filter(F.isnotnull(SLICE_COLUMN))
        .groupBy(*quote_identifiers(keys), SLICE_COLUMN)
        .agg(F.sum(weight).alias("_offset"))
        .withColumn("_offset", F.sum("_offset").over(offset_window))
    )
    # One row per slice, so the broadcast is bounded by MAX_SLICES regardless of input size.
    return (
        df.join(F.broadcast(offsets), [*keys, SLICE_COLUMN], "left")
        .withColumn(
            output_column, column(output_column) + F.coalesce("_offset", F.lit(0))
        )
        .select(quote_identifiers(df.drop(SLICE_COLUMN).columns))
    )


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> DataFrame:
    """Return the exact lower median of ``value_column`` per key, ignoring null keys and null values."""
    non_null_rows = drop_null_keys(df, [*keys, value_column])
    counts = non_null_rows.groupBy(quote_identifiers([*keys, value_column])).agg(
        F.count("*").alias("_count")
    )
    totals = counts.groupBy(quote_identifiers(keys)).agg(
        F.sum("_count").alias("_total")
    )
    slices = split_hot_keys(
        counts, keys, [value_column], non_null_rows, min_rows_per_slice
    )
    ranked = with_running_total(slices, keys, F.col("_count"), "_rank")
    return (
        look_up(ranked, totals, keys, "_key")
        .filter(F.col("_rank") * 2 >= F.col("_key._total"))
        .groupBy(quote_identifiers(keys))
        .agg(F.min(column(value_column)).alias(value_column))
    )
