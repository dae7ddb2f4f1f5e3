"""Data quality diagnostics for update feeds and tables: duplicate keys, conflicts, unmatched keys and nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowmend.functions.names import column, quote_identifier, quote_identifiers
from rowmend.functions.text import normalized_key
from rowmend.operators.duplicates import drop_null_keys
from rowmend.operators.lookup import look_up, anti_join
from rowmend.operators.sizing import stage_for_join


def find_duplicate_keys(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find duplicate keys in ``updates`` and the fan-out each would cause in a plain join with ``target``.

    Returns the keys with ``update_rows``, their ``distinct_values`` over ``columns``, ``target_rows`` and
    ``extra_rows``.
    """
    duplicate_keys = (
        drop_null_keys(updates, keys)
        .groupBy(quote_identifiers([*keys, *columns]))
        .agg(F.count("*").alias("_rows"))
        .groupBy(quote_identifiers(keys))
        .agg(F.sum("_rows").alias("update_rows"), F.count("*").alias("distinct_values"))
        .filter("update_rows > 1")
    )
    target_counts = target.groupBy(quote_identifiers(keys)).agg(
        F.count("*").alias("target_rows")
    )
    return (
        duplicate_keys.join(target_counts, list(keys), "left")
        .withColumn("target_rows", F.expr("coalesce(target_rows, 0)"))
        .withColumn("extra_rows", F.expr("target_rows * (update_rows - 1)"))
    )


def key_coverage(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Summarize in one row how well the update keys match the target's, using a single shuffle.

    Returns ``target_rows``, ``update_rows``, ``null_key_rows`` (updates with a null key),
    ``update_keys`` (distinct non-null keys) and ``unmatched_keys`` (those missing from the target).
    """
    update_keys = updates.select(*quote_identifiers(keys), F.lit(True).alias("_sent"))
    target_keys = target.select(*quote_identifiers(keys), F.lit(False))
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in quote_identifiers(keys)
    )
    return (
        update_keys.union(target_keys)
        .groupBy(quote_identifiers(keys))
        .agg(
            F.expr("count_if(_sent) AS _sent"), F.expr("count_if(NOT _sent) AS _stored")
        )
        .selectExpr(
            "coalesce(sum(_stored), 0) AS target_rows",
            "coalesce(sum(_sent), 0) AS update_rows",
            f"coalesce(sum(_sent) FILTER (WHERE NOT ({keys_not_null})), 0) AS null_key_rows",
            f"count_if({keys_not_null} AND _sent > 0) AS update_keys",
            f"count_if({keys_not_null} AND _stored = 0) AS unmatched_keys",
        )
    )


def unmatched_with_cause(
    target: DataFrame, updates: DataFrame, key: str, staging_dir: str | None = None
) -> DataFrame:
    """Return the full update rows whose string key is not in ``target``, with the likely ``cause``.

    ``no_key``: the key is null or blank. ``near_key``: it matches after normalizing padding and ASCII case.
    ``unknown_key``: anything else.

    Causes are computed on distinct keys, which are staged to measure their size. Full update rows are
    shuffled only if those keys are too large to broadcast.
    """
    normalized = normalized_key(column(key))
    keyed_df = drop_null_keys(updates, [key])
    unmatched_keys = anti_join(
        keyed_df.select(column(key)).distinct(), target, [key]
    ).withColumn("_near", normalized)
    target_keys = target.select(normalized.alias("_near")).distinct()
    cause = (
        F.when(F.isnull("_near"), "no_key")
        .when(F.isnotnull("_known._near"), "near_key")
        .otherwise("unknown_key")
    )
    causes = look_up(unmatched_keys, target_keys, ["_near"], "_known").select(
        column(key).alias("key"), cause.alias("cause")
    )
    staged, strategy = stage_for_join(causes, staging_dir)
    unmatched_df = look_up(
        keyed_df, staged.read().hint(strategy), {key: "key"}, "_stray"
    ).filter("_stray IS NOT NULL")
    null_key_df = updates.filter(column(key).isNull()).withColumn(
        "cause", F.lit("no_key")
    )
    return (
        unmatched_df.withColumn("cause", F.col("_stray.cause"))
        .drop("_stray")
        .unionByName(null_key_df)
    )


def simultaneous_conflicts(
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    timestamp_col: str,
    change_id_col: str,
) -> DataFrame:
    """Find updates with the same key and timestamp but different values for a column, compared as strings.

    Returns the keys and timestamp with ``column_name``, ``distinct_values``, the number of ``updates``
    that set the column, and ``last_<change_id_col>``. Rows with the same id count once.
    """
    group_cols = quote_identifiers([*keys, timestamp_col])
    # Most (key, timestamp) groups have a single update, so filter those out first. A hash is enough:
    # a collision only lets extra rows through, and the exact grouping below separates them.
    hashed_df = drop_null_keys(updates, [*keys, timestamp_col]).withColumn(
        "_instant", F.xxhash64(*group_cols)
    )
    has_multiple_updates = F.min(column(change_id_col)) < F.max(column(change_id_col))
    candidates = (
        hashed_df.groupBy("_instant")
        .agg(has_multiple_updates.alias("_shared"))
        .filter("_shared")
    )
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).cast("string").alias("_value"),
        )
        for name in columns
    ]
    return (
        look_up(hashed_df, candidates, ["_instant"], "_found")
        .filter("_found._shared")
        .select(
            *group_cols,
            column(change_id_col).alias("_id"),
            F.inline(F.array(*value_structs)),
        )
        .filter("_value IS NOT NULL")
        .groupBy(*group_cols, "column_name", "_value")
        .agg(F.count_distinct("_id").alias("_updates"), F.max("_id").alias("_id"))
        .groupBy(*group_cols, "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("_updates").alias("updates"),
            F.max("_id").alias(f"last_{change_id_col}"),
        )
        .filter("distinct_values > 1")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position, and counts of null, empty-string and other values, in one pass."""
    count_exprs = []
    for field in df.schema:
        name = quote_identifier(field.name)
        empty_count = (
            f"count_if({name} = '')" if isinstance(field.dataType, StringType) else "0L"
        )
        count_exprs.append(
            f"named_struct('present', count({name}), 'empty', {empty_count})"
        )
    return (
        df.selectExpr("count(*) AS total", f"array({', '.join(count_exprs)}) AS counts")
        .select("total", F.posexplode("counts").alias("position", "counts"))
        .select(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.expr("position + 1 AS column_no"),
            F.expr("total - counts.present AS null_rows"),
            F.expr("counts.empty AS empty_rows"),
            F.expr("counts.present - counts.empty AS value_rows"),
        )
    )
