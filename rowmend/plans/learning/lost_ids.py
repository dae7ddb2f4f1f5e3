"""Record linkage that suggests an employee for each update with a missing or unknown id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.text import (
    consonant_skeleton,
    normalized_name_tokens,
    normalized_key,
)
from rowmend.operators.duplicates import (
    latest_per_key,
    consistent_per_key,
    drop_null_keys,
)
from rowmend.operators.linkage import MatchCriterion, Attributes, find_best_matches
from rowmend.operators.lookup import look_up, anti_join
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    EMPLOYEE_VALUES,
    RECORD_SUMMARY_COLUMNS,
)
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage

MIN_SCORE = 10
"""A full-name match is sufficient on its own. A name token, department or salary match needs additional evidence."""

NEAR_ID_SCORE = 30
SALARY_BAND = 0.06
"""Bin width for log salary. Salaries in the same or adjacent bins are considered similar."""


def build_employee_attributes() -> Attributes:
    """Build the criteria for matching an update to an employee record. Weights are roughly bits of evidence."""
    name = F.array_join("name_words", " ")
    bin_id = F.floor(F.log("salary") / SALARY_BAND)
    return [
        [
            MatchCriterion("same name", 12, F.array(name)),
            MatchCriterion("similar name", 10, F.array(consonant_skeleton(name))),
            MatchCriterion("part of name", 4, F.col("name_words")),
        ],
        [
            MatchCriterion(
                "same department", 4, F.array(F.array_join("department_words", " "))
            )
        ],
        [
            MatchCriterion(
                "same salary", 7, F.array(F.when(F.col("salary") > 0, F.col("salary")))
            ),
            MatchCriterion(
                "near salary",
                2,
                F.array(bin_id),
                probes=F.array(bin_id - 1, bin_id, bin_id + 1),
            ),
        ],
    ]


def suggest_employee_matches(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per distinct update whose id matches no record, for manual review. Nothing is applied.

    ``status`` is ``suggested``, ``ambiguous`` if several employees tie for the best score, or ``no_match``.
    An id that matches exactly one employee after normalizing padding and case takes precedence. Otherwise
    ``score`` and ``evidence`` describe how well the best candidate's latest record matches the update's values.
    """
    keyed_records = drop_null_keys(
        records.select(*RECORD_SUMMARY_COLUMNS), EMPLOYEE_KEY
    )
    employees = stage(
        _normalize_for_matching(
            latest_per_key(keyed_records, EMPLOYEE_KEY, ["record_id"])
        )
    ).read()
    unmatched = anti_join(
        feed.select("update_id", *EMPLOYEE_KEY, *EMPLOYEE_VALUES),
        employees,
        EMPLOYEE_KEY,
    ).distinct()
    normalized_ids = consistent_per_key(
        employees.select("near_id", "record_id"), ["near_id"]
    )
    unmatched = stage(
        look_up(_normalize_for_matching(unmatched), normalized_ids, ["near_id"], "near")
    ).read()

    unresolved = unmatched.filter("near.record_id IS NULL")
    fuzzy_matches = find_best_matches(
        unresolved,
        "update_id",
        employees,
        "record_id",
        build_employee_attributes(),
        MIN_SCORE,
    )
    id_matches = unmatched.filter("near.record_id IS NOT NULL").select(
        "update_id",
        "near.record_id",
        F.lit(NEAR_ID_SCORE).alias("score"),
        F.lit("similar id").alias("evidence"),
    )
    linked = unmatched.join(id_matches.unionByName(fuzzy_matches), "update_id", "left")
    status = (
        F.when(F.isnotnull("record_id"), "suggested")
        .when(F.isnotnull("score"), "ambiguous")
        .otherwise("no_match")
    )
    return look_up(
        linked, employees.select("record_id", "emp_id"), ["record_id"], "person"
    ).select(
        "update_id",
        "emp_id",
        status.alias("status"),
        F.col("person.emp_id").alias("suggested_emp_id"),
        "record_id",
        "score",
        "evidence",
    )


def _normalize_for_matching(df: DataFrame) -> DataFrame:
    normalized_columns = {
        "near_id": normalized_key(F.col("emp_id")),
        "name_words": normalized_name_tokens(F.col("name")),
        "department_words": normalized_name_tokens(F.col("department")),
    }
    return df.withColumns(normalized_columns).drop("name", "department")


def link_keyless_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an employee for each update with an unmatched id, based on its name, department and salary."""
    workspace = Workspace(spark, data_dir)
    return suggest_employee_matches(
        workspace.read("employee_updates"), workspace.read("employee_master")
    )
