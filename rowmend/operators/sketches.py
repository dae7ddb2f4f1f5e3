"""Fixed-memory approximate aggregates for sizing a job before running it. Only sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.names import column

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_LOG_SIZE = 14

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
FREQUENT_SKETCH_ERROR = 3.5


def distinct_keys_by_period(df: DataFrame, key: str, period: Column) -> DataFrame:
    """Return exact ``rows`` and approximate ``keys_in_period`` and cumulative ``keys_so_far`` per ``period``."""
    # Hash first, because the sketch supports only some types and ignores empty strings.
    hashed = F.when(column(key).isNotNull(), F.xxhash64(column(key)))
    period_sketches = df.groupBy(period.alias("period")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(hashed, DISTINCT_SKETCH_LOG_SIZE).alias("sketch"),
    )
    # This unpartitioned window processes only one sketch per period, regardless of input size.
    cumulative_window = Window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return period_sketches.select(
        "period",
        "rows",
        F.hll_sketch_estimate("sketch").alias("keys_in_period"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_so_far"
        ),
    )


def frequent_keys(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return keys making up at least ``min_support`` of non-null-key rows, with ``approx_rows`` and ``total_rows``.

    There are no false negatives, and no key below half that fraction is reported. The count error is at most a
    quarter of ``min_support`` times ``total_rows``.
    """
    max_error = min_support / 4
    num_counters = math.ceil(FREQUENT_SKETCH_ERROR / max_error)
    # At most this many keys can each reach half of min_support.
    top_k = math.ceil(2 / min_support)
    return (
        df.select(column(key).alias("key"))
        .filter("key IS NOT NULL")
        .selectExpr(
            f"approx_top_k(key, {top_k}, {num_counters}) AS top",
            "count(*) AS total_rows",
        )
        .select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * (min_support - max_error))
        .select(
            F.col("item").alias(key), F.col("count").alias("approx_rows"), "total_rows"
        )
    )
