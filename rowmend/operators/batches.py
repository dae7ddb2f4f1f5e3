"""Validation of batches that specify their own update mode and columns to update."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.text import ascii_upper
from rowmend.operators.rule import Mode


def with_batch_status(
    batches: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Validate each batch's ``update_mode`` and ``column_names`` against a target's key and non-key columns.

    Adds ``status``, the first that applies of ``bad_mode``, ``unknown_column``, ``no_columns`` and
    ``ok``. Valid batches also get ``resolved_columns``: the requested non-key columns in the target's
    casing and order. Modes must match exactly; column names are matched ignoring ASCII case.
    """
    requested_cols = F.transform("column_names", ascii_upper)
    target_cols = F.transform(F.lit([*keys, *columns]), ascii_upper)
    resolved_cols = F.filter(
        F.lit(list(columns)),
        lambda name: F.array_contains(requested_cols, ascii_upper(name)),
    )
    is_valid_mode = F.col("update_mode").isin([mode.value for mode in Mode])
    status = (
        F.when(~F.coalesce(is_valid_mode, F.lit(False)), "bad_mode")
        .when(
            F.array_size(F.array_except(requested_cols, target_cols)) > 0,
            "unknown_column",
        )
        .when(F.array_size(resolved_cols) > 0, "ok")
        .otherwise("no_columns")
    )
    return batches.withColumn("status", status).withColumn(
        "resolved_columns", F.when(F.col("status") == "ok", resolved_cols)
    )
