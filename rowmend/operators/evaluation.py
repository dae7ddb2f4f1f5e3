"""Helpers that avoid recomputing expensive expressions and DataFrames."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so downstream filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expression once per reference,
    which multiplies the cost of parsing or decryption. It cannot do so past a generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk for the duration of the ``with`` block.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_broadcast_join(rows: DataFrame) -> bool:
    """Return whether Spark plans the last join of ``rows`` as a broadcast, which avoids shuffling the other side."""
    last_join = re.search(
        r"^\W*(\w+Join) ",
        rows._jdf.queryExecution().sparkPlan().toString(),
        re.MULTILINE,
    )
    return not last_join or last_join[1].startswith("Broadcast")
