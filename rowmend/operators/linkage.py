"""Record linkage for rows that have no usable join key, without pairwise comparison.

The match score of a row and a record is the sum, across attributes, of the highest-weighted criterion
they satisfy in each. Every combination of criteria that reaches the minimum score becomes a *blocking
key* (the ``clue`` column), a hash of the values to match. Records are aggregated to one row per blocking
key, and each input row looks up its own blocking keys. This finds the same best match as scoring all
pairs, at linear cost regardless of how frequent a value is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import column
from rowmend.operators.lookup import look_up


@dataclass(frozen=True)
class MatchCriterion:
    """A weighted criterion, satisfied when the ``values`` arrays of a row and a record share a non-null element.

    ``probes`` overrides ``values`` on the row side, for example to also search adjacent bands.
    """

    label: str
    weight: int
    values: Column
    probes: Column | None = None


Attributes = Sequence[Sequence[MatchCriterion]]


def find_best_matches(
    df: DataFrame,
    row_id: str,
    records: DataFrame,
    record_id: str,
    attributes: Attributes,
    min_score: int,
) -> DataFrame:
    """Return the best ``score`` and its ``evidence`` for each row with a match scoring at least ``min_score``.

    The ``record_id`` column identifies the best match, and is null if several records tie for the best score.
    """
    record_index = (
        _build_blocking_keys(records, record_id, attributes, min_score, probing=False)
        .groupBy("clue")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    )
    probes = _build_blocking_keys(df, row_id, attributes, min_score, probing=True)
    # Force a sort-merge join. Spark's size estimates ignore that each row explodes into dozens of
    # blocking keys, so it would otherwise broadcast far too much data.
    candidates = look_up(probes, record_index.hint("merge"), ["clue"], "held")
    return (
        candidates.filter("held.lowest IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("max(struct(score, held.highest, evidence)) AS best"),
            F.expr("min(struct(-score, held.lowest)).lowest AS lowest"),
        )
        .select(
            F.col("id").alias(row_id),
            F.expr("IF(lowest = best.highest, lowest, NULL)").alias(record_id),
            "best.score",
            "best.evidence",
        )
    )


def _build_blocking_keys(
    df: DataFrame, id_column: str, attributes: Attributes, min_score: int, probing: bool
) -> DataFrame:
    names = [f"attribute_{index}" for index in range(len(attributes))]
    options = [
        _match_options(criteria, probing).alias(name)
        for name, criteria in zip(names, attributes)
    ]
    combinations = df.select(column(id_column).alias("id"), *options)
    for name in names:
        combinations = combinations.withColumn(name, F.explode_outer(name))
    return combinations.select(
        "id",
        F.xxhash64(*[f"{name}.value" for name in names]).alias("clue"),
        F.expr(" + ".join(f"{name}.weight" for name in names)).alias("score"),
        F.concat_ws(", ", *[f"{name}.label" for name in names]).alias("evidence"),
    ).filter(F.col("score") >= min_score)


def _match_options(criteria: Sequence[MatchCriterion], probing: bool) -> Column:
    """Return an array of all match options for one attribute, including a zero-weight option that skips it."""

    def build_option(label: str | None, weight: int, value: Column) -> Column:
        label_column = F.lit(label).cast("string").alias("label")
        return F.struct(
            label_column,
            F.lit(weight).alias("weight"),
            F.xxhash64(F.lit(label), value).alias("value"),
        )

    def expand_criterion(criterion: MatchCriterion) -> Column:
        values = (
            criterion.probes
            if probing and criterion.probes is not None
            else criterion.values
        )
        non_null_values = F.coalesce(F.array_compact(values), F.array())
        return F.transform(
            non_null_values,
            lambda value: build_option(criterion.label, criterion.weight, value),
        )

    return F.concat(
        F.array(build_option(None, 0, F.lit(0))), *map(expand_criterion, criteria)
    )
