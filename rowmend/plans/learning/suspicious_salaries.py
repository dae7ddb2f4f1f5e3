"""Detect mistyped salary updates using audit results as training labels.

Errors such as an extra digit, transposed digits or a monthly figure show up in the ratio of the new salary to
the stored one, or in its magnitude if none is stored. Both features are binned on a log scale, which
assigns every update to one of fewer than 5,000 grid cells, regardless of feed size.

A cell's score is its labelled error rate, smoothed towards the rates of progressively coarser bins when it
has few labels. Training is therefore a single aggregation, with no iteration or convergence concerns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmend.operators.lookup import look_up, anti_join
from rowmend.plans.conventions import (
    EMPLOYEE_KEY,
    LATEST_SALARY_RULE,
    filter_salary_updates,
)
from rowmend.plans.learning.holdout import is_holdout
from rowmend.plans.table_update import UpdateReport, update_table
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage
from rowmend.sources.table import Table
from rowmend.sources.versioned import VersionedTable

# Widths are in natural log units. A narrow bin spans about 6%, enough to distinguish a ratio of 1/10 from 1/12.
NARROW_BIN_WIDTH = 1 / 16
WIDE_BIN_WIDTH = 1 / 2
MAX_SALARY_JUMP = 3
BIN_COLUMNS = ["measure", "wide_band", "narrow_band", "size_band"]
"""The bin hierarchy, from coarsest to finest."""

PRIOR_SCORE = 0.05
"""The prior error rate, before any labels are observed."""
PRIOR_WEIGHT = 3
"""The number of labels at which a bin's own error rate has the same weight as its parent's score."""

QUARANTINE_THRESHOLD = 0.5


def score_salary_updates(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate the probability that each distinct salary update is incorrect.

    Labels of updates marked ``held_out`` are excluded from training and reserved for evaluation.
    """
    held_out = F.isnotnull("audit_wrong") & is_holdout("update_id")
    updates = (
        stage(_with_feature_bins(feed, records).distinct())
        .read()
        .withColumn("held_out", held_out)
    )
    label = F.when(~F.col("held_out"), F.col("audit_wrong"))
    cells = updates.groupBy(BIN_COLUMNS).agg(
        F.count(label).alias("verdicts"), F.count_if(label).alias("wrong")
    )
    # The windows and the broadcast process one row per cell, so they are bounded by grid size, not data volume.
    score = F.lit(PRIOR_SCORE)
    for depth in range(1, len(BIN_COLUMNS) + 1):
        bin_window = Window.partitionBy(BIN_COLUMNS[:depth])
        error_count = F.sum("wrong").over(bin_window)
        label_count = F.sum("verdicts").over(bin_window)
        score = (error_count + score * PRIOR_WEIGHT) / (label_count + PRIOR_WEIGHT)
    scores = F.broadcast(cells.select(*BIN_COLUMNS, score.alias("score")))
    return updates.join(scores, BIN_COLUMNS).select(
        "update_id", "audit_wrong", "score", "held_out"
    )


def patch_plausible_salaries(
    master: Table, feed: DataFrame, quarantine: VersionedTable, staging: str
) -> UpdateReport:
    """Patch each record with its latest salary update that scores below the quarantine threshold.

    Updates at or above the threshold are written to ``quarantine`` for audit, with all columns and their score.
    """
    suspicious = score_salary_updates(feed, master.read()).filter(
        F.col("score") >= QUARANTINE_THRESHOLD
    )
    salaries = filter_salary_updates(feed)
    quarantine.write(
        salaries.join(suspicious.select("update_id", "score"), "update_id").distinct()
    )
    return update_table(
        master,
        anti_join(salaries, quarantine.read(), ["update_id"]),
        LATEST_SALARY_RULE,
        staging,
    )


def _with_feature_bins(feed: DataFrame, records: DataFrame) -> DataFrame:
    def assign_bin(log_value: Column, width: float) -> Column:
        return F.coalesce(F.rint(log_value / width).cast("int"), F.lit(0))

    stored = (
        records.filter("salary > 0")
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.max_by("salary", "record_id").alias("salary"))
    )
    log_salary = F.log("salary")
    log_ratio = log_salary - F.log("stored.salary")
    feature = F.coalesce(
        F.signum(log_ratio) * F.least(F.abs(log_ratio), F.lit(MAX_SALARY_JUMP)),
        log_salary,
    )
    return look_up(filter_salary_updates(feed), stored, EMPLOYEE_KEY, "stored").select(
        "update_id",
        "audit_wrong",
        F.when(log_ratio.isNotNull(), "jump")
        .when(log_salary.isNotNull(), "size")
        .otherwise("not_positive")
        .alias("measure"),
        assign_bin(feature, WIDE_BIN_WIDTH).alias("wide_band"),
        assign_bin(feature, NARROW_BIN_WIDTH).alias("narrow_band"),
        assign_bin(log_salary, WIDE_BIN_WIDTH).alias("size_band"),
    )


def score_suspicious_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every salary in the change feed, so that likely errors can be quarantined before they are applied."""
    workspace = Workspace(spark, data_dir)
    return score_salary_updates(
        workspace.read("employee_updates"), workspace.read("employee_master")
    )


def hold_back_suspicious_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch employee master salaries from the change feed, quarantining updates that look mistyped."""
    workspace = Workspace(spark, data_dir)
    master = workspace.working_copy("employee_master")
    patch_plausible_salaries(
        master,
        workspace.read("employee_updates"),
        workspace.table("held_back_updates"),
        workspace.staging,
    )
    return master.read().select("record_id", *EMPLOYEE_KEY, "salary")
