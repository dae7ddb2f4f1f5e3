"""Tests that physical plans scale to large and skewed tables."""

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rowmend import (
    UpdateRule,
    VersionedTable,
    apply_update,
    apply_update_sql,
    fill_null,
    inline_rows,
    patch,
)
from rowmend.functions.values import estimate_byte_size
from rowmend.operators.diagnosis import simultaneous_conflicts, unmatched_with_cause
from rowmend.operators.duplicates import disputed_rows
from rowmend.operators.history import build_validity_periods
from rowmend.operators.linkage import MatchCriterion, find_best_matches
from rowmend.operators.replay import replay_updates
from rowmend.operators.sizing import (
    HASH_LIMIT_SETTING,
    LARGE_TARGET_SETTING,
    measured_update,
)
from rowmend.operators.update import derive_patch
from rowmend.plans.conventions import LATEST_SALARY_RULE, filter_salary_updates
from rowmend.plans.revert import revert_version
from rowmend.plans.staff.dropped_files import LINE_SCHEMA
from rowmend.plans.table_update import update_table
from rowmend.plans.workspace import Workspace
from rowmend.sources.lines import parse_json_lines, filter_valid_lines
from tests.support import get_final_plan, collect_sorted_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scaled down so that a few thousand rows count as a large partition.
SMALL_PARTITIONS = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

ALTERNATING_MODE = "IF(at % 2 = 0, 'fill_null', 'replace')"


@pytest.fixture
def work(spark, data_dir):
    return Workspace(spark, data_dir)


def create_skewed_df(spark, hot_key):
    df = spark.range(60_000, numPartitions=12)
    return df.selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS k", "xxhash64(id) AS v", "id AS at"
    )


def test_feed_scan_uses_column_pruning_filter_pushdown_and_partial_aggregation(work):
    updated_df = apply_update(
        work.read("employees"),
        filter_salary_updates(work.read("employee_updates")),
        LATEST_SALARY_RULE,
    )
    with settings(work.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(updated_df)
    scan = next(line for line in plan.splitlines() if "employee_updates" in line)
    assert (
        "ReadSchema: struct<update_id:bigint,emp_id:string,salary:int,changed_at:timestamp>"
        in scan
    )
    assert "PushedFilters: [IsNotNull(salary), IsNotNull(emp_id)]" in scan
    assert "partial_max" in plan
    assert "Window" not in plan


def test_inline_update_does_not_shuffle_target(work):
    raises_df = inline_rows(work.spark, [("E1", 5)], ["emp_id", "salary"])
    plan = get_final_plan(patch(work.read("employees"), raises_df, "emp_id"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_update_respects_disabled_auto_broadcast(work):
    with settings(work.spark, NO_BROADCAST):
        plan = get_final_plan(
            apply_update(
                work.read("employees"),
                work.read("employee_updates"),
                LATEST_SALARY_RULE,
            )
        )
    assert "Broadcast" not in plan


@pytest.mark.parametrize("apply", [apply_update, apply_update_sql])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_uses_skew_join_when_updates_are_aggregated_by_join_key(spark, apply, hot_key):
    rule = UpdateRule("k", "v", on_duplicate="latest", order_by="at")
    with settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in get_final_plan(
            apply(
                create_skewed_df(spark, hot_key), create_skewed_df(spark, hot_key), rule
            )
        )


@pytest.mark.parametrize(
    "regrouped",
    [
        lambda df: disputed_rows(df, ["k"]),
        lambda df: derive_patch(
            df, df, UpdateRule("k", "v", on_duplicate="latest", order_by="at")
        ),
        lambda df: simultaneous_conflicts(
            df.selectExpr("*", "sign(k) AS instant"), ["k"], ["v"], "instant", "at"
        ),
        lambda df: replay_updates(
            df.filter("at % 3 = 1"), df, ["k"], ["at"], {"v": F.expr(ALTERNATING_MODE)}
        ),
    ],
    ids=["disputed_rows", "derive_patch", "simultaneous_conflicts", "replay_updates"],
)
def test_uses_skew_join_when_result_is_grouped_by_join_key(spark, regrouped):
    with settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in get_final_plan(regrouped(create_skewed_df(spark, 0)))


def test_fan_out_uses_skew_join_for_skewed_updates(spark):
    target_df = spark.range(60_000).selectExpr("id AS k", "id AS v")
    with settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in get_final_plan(
            patch(
                target_df,
                create_skewed_df(spark, 0),
                "k",
                columns="v",
                on_duplicate="fan_out",
            )
        )


class TestLargeTarget:
    """Join strategies for a feed that far exceeds Spark's broadcast threshold but deduplicates to 100 small rows."""

    RULE = UpdateRule("k", "v", on_duplicate="latest", order_by="at")
    SCALED_DOWN = {
        LARGE_TARGET_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "10",
    }

    def updated(self, spark, apply, extra_settings):
        target_df = spark.range(50_000).selectExpr("id AS k", "0L AS v")
        feed_df = spark.range(50_000).selectExpr("id % 100 AS k", "id AS v", "id AS at")
        with settings(spark, self.SCALED_DOWN | extra_settings), measured_update(
            target_df, feed_df, self.RULE
        ) as update_args:
            result_df = apply(target_df, *update_args)
            plan = get_final_plan(result_df)
            assert collect_sorted_rows(result_df) == collect_sorted_rows(
                apply_update(target_df, feed_df, self.RULE)
            )
        assert not any(
            Path(urlparse(uri).path).exists() for uri in update_args[0].inputFiles()
        )
        return plan

    @pytest.mark.parametrize("apply", [apply_update, apply_update_sql])
    def test_uses_broadcast_join_when_deduplicated_updates_are_small(
        self, spark, apply
    ):
        plan = self.updated(spark, apply, {})
        assert "BroadcastHashJoin" in plan
        assert "hashpartitioning" not in plan

    @pytest.mark.parametrize(
        ("limit", "threshold", "join"),
        [
            ("5000", "10m", "ShuffledHashJoin"),
            ("50000", "-1", "ShuffledHashJoin"),
            ("500", "10m", "SortMergeJoin"),
        ],
    )
    def test_uses_shuffle_join_above_broadcast_limit(
        self, spark, limit, threshold, join
    ):
        conf = {
            HASH_LIMIT_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
        plan = self.updated(spark, apply_update, conf)
        assert join in plan
        assert "Broadcast" not in plan

    def test_uses_shuffle_join_when_updates_fit_executor_but_are_too_large_for_driver(
        self, spark
    ):
        target_df = spark.range(50_000).selectExpr("id AS k", "'' AS v")
        feed_df = spark.range(40_000).selectExpr(
            "id AS k", "repeat('a', 1000) AS v", "id AS at"
        )
        with settings(spark, {LARGE_TARGET_SETTING: "1000"}), measured_update(
            target_df, feed_df, self.RULE
        ) as update_args:
            length_counts_df = (
                apply_update(target_df, *update_args).groupBy(F.length("v")).count()
            )
            assert "Broadcast" not in get_final_plan(length_counts_df)
            assert collect_sorted_rows(length_counts_df) == [
                (0, 10_000),
                (1000, 40_000),
            ]

    @pytest.mark.parametrize("limit", ["500", "500000"])
    def test_uses_skew_join_with_either_shuffle_strategy(self, spark, limit):
        target_df = create_skewed_df(spark, 0)
        feed_df = spark.range(1_000).selectExpr("id AS k", "id AS v", "id AS at")
        conf = SMALL_PARTITIONS | {
            LARGE_TARGET_SETTING: "1000",
            HASH_LIMIT_SETTING: limit,
        }
        with settings(spark, conf), measured_update(
            target_df, feed_df, self.RULE
        ) as update_args:
            assert "skew=true" in get_final_plan(apply_update(target_df, *update_args))


def test_revert_does_not_broadcast_snapshots_or_large_later_updates(
    spark, tmp_path, monkeypatch
):
    plans = []

    def spy_measured_update(target_df, updates_df, *args):
        plans.append(get_final_plan(updates_df))
        return measured_update(target_df, updates_df, *args)

    monkeypatch.setattr("rowmend.plans.revert.measured_update", spy_measured_update)
    table = VersionedTable(spark, str(tmp_path))
    for value in (1, 2):
        table.write(spark.range(1_000).selectExpr("id AS k", f"{value} AS v"))
    later_run = (spark.range(400).selectExpr("id AS k", "2 AS v"), UpdateRule("k"))
    update_table(table, *later_run)
    with settings(spark, {LARGE_TARGET_SETTING: "0", HASH_LIMIT_SETTING: "5000"}):
        revert_version(table, 2, "k", ["v"], later_runs=[later_run])
    assert "SortMergeJoin" in plans[-1]
    assert "Broadcast" not in plans[-1]
    assert collect_sorted_rows(table.read().groupBy("v").count()) == [
        (1, 600),
        (2, 400),
    ]


def test_fill_null_shuffles_only_null_rows_and_measures_only_their_updates(work):
    master_df = work.read("employee_master")
    feed_df = filter_salary_updates(work.read("employee_updates"))
    rule = replace(LATEST_SALARY_RULE, mode="fill_null")
    expected = collect_sorted_rows(
        apply_update_sql(master_df, feed_df, rule).select("record_id", "salary")
    )
    conf = NO_BROADCAST | {LARGE_TARGET_SETTING: "0"}
    with settings(work.spark, conf), measured_update(
        master_df, feed_df, rule
    ) as update_args:
        filled_df = apply_update(master_df, *update_args)
        assert re.search(
            r"Exchange hashpartitioning\(emp_id.*\n.*Filter isnull\(salary",
            get_final_plan(filled_df),
        )
        assert get_final_plan(filled_df).count("Exchange") == 2
        assert update_args[0].count() <= master_df.filter("salary IS NULL").count()
        assert collect_sorted_rows(filled_df.select("record_id", "salary")) == expected


def test_fill_null_with_broadcast_scans_target_once(work):
    raises_df = inline_rows(work.spark, [("E1", 5)], ["emp_id", "salary"])
    assert (
        get_final_plan(
            fill_null(work.read("employee_master"), raises_df, "emp_id")
        ).count("FileScan")
        == 1
    )


def test_unmatched_updates_are_found_without_shuffling_full_rows(work):
    with settings(work.spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        plan = get_final_plan(
            unmatched_with_cause(
                work.read("employees"), work.read("employee_updates"), "emp_id"
            )
        )
    assert "hashpartitioning" not in plan


def test_size_estimate_includes_nested_values_and_ignores_compression(spark):
    long_str = "repeat('a', 1000)"
    exprs = [
        long_str,
        f"array({long_str}, NULL)",
        f"map(1, {long_str})",
        f"struct({long_str}, 1)",
        f"CAST({long_str} AS VARIANT)",
    ]
    df = spark.range(2).selectExpr(
        *[f"IF(id = 0, {expr}, NULL) AS c{i}" for i, expr in enumerate(exprs)]
    )
    non_null_sizes, null_sizes = df.select(
        [estimate_byte_size(df[field.name], field.dataType) for field in df.schema]
    ).collect()
    assert all(1_000 < size < 1_100 for size in non_null_sizes)
    assert all(8 <= size < 100 for size in null_sizes)


def test_plan_stays_small_when_key_is_split_into_thousands_of_slices(spark):
    changes_df = spark.range(20_000).selectExpr(
        "0 AS k", "id DIV 7 AS v", "id AS at", "id"
    )
    periods_df = build_validity_periods(
        changes_df, ["k"], "v", "at", "id", min_rows_per_slice=3
    )
    assert len(get_final_plan(periods_df)) < 30_000
    assert (
        periods_df.filter(
            "valid_from = v * 7 AND coalesce(valid_to, 20006) = valid_from + 7"
        ).count()
        == 2_858
    )


def test_exploded_match_values_are_not_broadcast(spark):
    df = spark.range(100).selectExpr("id", "sequence(id, id + 50) AS words")
    attributes = [[MatchCriterion("word", 1, F.col("words"))]]
    matches_df = find_best_matches(
        df, "id", df.withColumnRenamed("id", "record"), "record", attributes, 1
    )
    assert "Broadcast" not in get_final_plan(matches_df)


def test_bucketed_target_is_not_shuffled(spark, tmp_path):
    df = spark.range(1_000).selectExpr("id AS k", "id AS v")
    df.write.bucketBy(8, "k").saveAsTable("bucketed", path=str(tmp_path / "bucketed"))
    try:
        with settings(spark, NO_BROADCAST):
            plan = get_final_plan(patch(spark.table("bucketed"), df, "k"))
    finally:
        spark.sql("DROP TABLE bucketed")
    assert "Bucketed: true" in plan
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1


def test_json_line_is_parsed_once_when_fields_are_reused(work):
    plan = get_final_plan(
        filter_valid_lines(
            parse_json_lines(work.read("update_lines"), LINE_SCHEMA)
        ).filter("salary > 0")
    )
    assert plan.count("from_json(") == 1
