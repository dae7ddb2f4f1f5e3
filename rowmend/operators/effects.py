"""Dry-run analysis of how an update would change its target, without writing anything."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import column, quote_identifiers
from rowmend.operators.rule import Mode
from rowmend.operators.update import Matches


def changed_values(matches: Matches, id_cols: Sequence[Column | str]) -> DataFrame:
    """Return one row per changed value: ``id_cols``, ``column_name``, and string ``old_value`` and ``new_value``."""
    changes = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).cast("string").alias("old_value"),
            matches.new(name).cast("string").alias("new_value"),
            matches.changes(name).alias("_changes"),
        )
        for name in matches.rule.columns
    ]
    return (
        matches.rows.filter(matches.matched)
        .select(*id_cols, F.inline(F.array(*changes)))
        .filter("_changes")
        .drop("_changes")
    )


def compare_modes(matches: Matches) -> DataFrame:
    """Count the values that would be filled, overwritten, cleared or unchanged, per mode and updated column."""
    summary_structs = []
    for mode in Mode:
        for name in matches.rule.columns:
            is_changed = matches.changes(name, mode)
            was_null = column(name).isNull()
            is_null = matches.new(name, mode).isNull()
            summary_structs.append(
                F.struct(
                    F.lit(mode.value).alias("update_mode"),
                    F.lit(name).alias("column_name"),
                    F.count_if(is_changed & was_null).alias("filled"),
                    F.count_if(is_changed & ~was_null & ~is_null).alias("overwritten"),
                    F.count_if(is_changed & is_null).alias("cleared"),
                    F.count_if(~is_changed).alias("unchanged"),
                )
            )
    return matches.rows.agg(F.array(*summary_structs).alias("lines")).select(
        F.inline("lines")
    )


def group_impact(matches: Matches, group_col: str, amount_col: str) -> DataFrame:
    """Compare row counts and ``amount_col`` totals by ``group_col`` before and after an update to both columns.

    Returns one row per group: ``rows_before``, ``rows_after``, ``moved_in``, ``moved_out``,
    ``<amount_col>_before`` and ``<amount_col>_after``.
    """
    row_versions = F.array(
        F.struct(
            F.lit(False).alias("after"),
            column(group_col).alias("group"),
            column(amount_col).alias("amount"),
        ),
        F.struct(
            F.lit(True).alias("after"),
            matches.new(group_col).alias("group"),
            matches.new(amount_col).alias("amount"),
        ),
    )
    is_after = F.col("after")
    group_changed = F.col("moved")
    return (
        matches.rows.select(
            matches.changes(group_col).alias("moved"), F.inline(row_versions)
        )
        .groupBy(F.col("group").alias(group_col))
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.count_if(is_after & group_changed).alias("moved_in"),
            F.count_if(~is_after & group_changed).alias("moved_out"),
            F.coalesce(F.sum(F.when(~is_after, F.col("amount"))), F.lit(0)).alias(
                f"{amount_col}_before"
            ),
            F.coalesce(F.sum(F.when(is_after, F.col("amount"))), F.lit(0)).alias(
                f"{amount_col}_after"
            ),
        )
    )


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between two snapshots of a table. No key is needed.

    Adds ``change``, either ``added`` or ``removed``, and ``copies``, the absolute difference in count.
    """
    columns = quote_identifiers(before.columns)
    signed_df = before.select(*columns, F.lit(-1).alias("_sign")).union(
        after.select(*columns, F.lit(1))
    )
    delta = F.col("_balance")
    return (
        signed_df.groupBy(columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(delta != 0)
        .select(
            *columns,
            F.when(delta > 0, "added").otherwise("removed").alias("change"),
            F.abs(delta).alias("copies"),
        )
    )
