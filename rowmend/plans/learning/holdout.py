"""Deterministic holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.2


def is_holdout(id_col: str) -> Column:
    """Return a predicate selecting about 20% of ids. It hashes only the id, so the split is stable across runs."""
    return F.xxhash64(id_col) / 2.0**64 + 0.5 < HOLDOUT_FRACTION
