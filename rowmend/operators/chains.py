"""Resolve arbitrarily long chains of edges, such as *superseded by* or *reports to*, to their terminal nodes."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowmend.functions.names import column
from rowmend.operators.duplicates import drop_null_keys
from rowmend.operators.lookup import look_up
from rowmend.sources.staging import stage

JUMPS_PER_PASS = 3


def resolve_chains(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return each source ``node``, the terminal node of its chain as ``end``, and the number of ``hops`` to it.

    A node has at most one outgoing edge, and a chain ends at the first node without one. If a chain
    enters a cycle, ``end`` and ``hops`` are null.

    Uses pointer jumping: the distance covered grows fourfold per pass, so a million-edge chain takes
    ten passes. While any unresolved chain has a terminal node, every pass resolves at least one node;
    once a pass resolves none, only chains with cycles remain. Each pass is staged in shared storage,
    so losing an executor recomputes at most one pass.
    """
    initial_df = drop_null_keys(edges, [source_col, target_col]).select(
        column(source_col).alias("node"),
        column(target_col).alias("end"),
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("arrived"),
    )
    pending_df = stage(initial_df).read()
    resolved_dfs = []
    while True:
        pointers = reduce(DataFrame.union, resolved_dfs, pending_df)
        for _ in range(JUMPS_PER_PASS):
            pending_df = _jump_pointers(pending_df, pointers)
        progress = Observation()
        observed_df = pending_df.observe(
            progress,
            F.count("*").alias("nodes"),
            F.count_if("arrived").alias("arrivals"),
        )
        staged_df = stage(observed_df).read()
        resolved_dfs.append(staged_df.filter("arrived"))
        pending_df = staged_df.filter("NOT arrived")
        if progress.get["arrivals"] in (0, progress.get["nodes"]):
            break
    return reduce(DataFrame.union, resolved_dfs[:-1], staged_df).select(
        "node",
        *[F.when(F.col("arrived"), F.col(name)).alias(name) for name in ("end", "hops")]
    )


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    return look_up(nodes, pointers, {"end": "node"}, "ahead").selectExpr(
        "node",
        "coalesce(ahead.end, end) AS end",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.arrived, true) AS arrived",
    )
