"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.llm.scratch import ScratchSpace
from rowmend.operators.lookup import look_up


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, returned as ``parent``.

    ``edges`` holds ``(node, parent)`` rows with ``parent < node``. Component roots get no output row.

    In each iteration a node keeps its smallest parent, relinks its other parents to that one, and moves up to
    its grandparent (pointer jumping). Long chains therefore converge in a logarithmic number of iterations, and
    the edge count never grows. Each iteration is materialised, and the edges of a high-degree node are never
    collected in a single task.
    """
    current = scratch.save(edges.select("node", "parent"), total=F.lit(1))
    while current.total:
        min_parents = current.rows.groupBy("node").agg(F.min("parent").alias("parent"))
        relinked_edges = look_up(current.rows, min_parents, ["node"], "own").selectExpr(
            "IF(parent = own.parent, node, parent) AS node",
            "own.parent",
            "parent != own.parent AS moved",
        )
        compressed_edges = look_up(
            relinked_edges, min_parents, {"parent": "node"}, "above"
        ).selectExpr(
            "node",
            "coalesce(above.parent, parent) AS parent",
            "moved OR above IS NOT NULL AS moved",
        )
        previous = current
        current = scratch.save(compressed_edges, total=F.col("moved"))
        previous.staged.discard()
    return current.rows.select("node", "parent").distinct()
