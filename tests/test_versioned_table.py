"""Tests for publishing versioned tables: failed writes, interrupted runs, concurrent writers and rollback."""

import logging
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from rowmend import (
    PublishGate,
    UpdateRule,
    VersionedTable,
    patch_table,
    rehearse_update,
    revert_version,
    run_updates,
    update_partitions,
    update_table,
)
from rowmend.errors import (
    CheckFailedError,
    ConcurrentUpdateError,
    DuplicateKeyError,
    SchemaMismatchError,
    TableError,
)
from rowmend.operators.sizing import LARGE_TARGET_SETTING
from rowmend.plans.conventions import SALARY_LIST_SCHEMA
from rowmend.sources.folders import FileSystem
from rowmend.sources.versioned import ATOMIC_RENAME_SETTING
from tests.support import create_df, collect_sorted_rows, settings

SCHEMA = "emp_id string, salary int"
ORIGINAL_ROWS = [("a", 1), ("b", 2)]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "the table")).create(
        create_df(spark, SCHEMA, *ORIGINAL_ROWS)
    )


def add(amount):
    return lambda df: df.withColumn("salary", F.col("salary") + amount)


def read_parquet_bytes(directory):
    return {path: path.read_bytes() for path in Path(directory).rglob("*.parquet")}


def test_update_overwrites_table_and_reports_row_counts(spark, table, tmp_path, caplog):
    updates = create_df(spark, SCHEMA, ("a", 1), ("b", 5), ("c", 9))
    with caplog.at_level(logging.INFO, "rowmend"):
        report = update_table(
            table.name, updates, UpdateRule("emp_id"), str(tmp_path / "staging")
        )
    assert (report.written_rows, report.matched_rows, report.changed_rows) == (2, 2, 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 5)]
    assert str(report) in caplog.text
    assert not read_parquet_bytes(tmp_path / "staging")


def test_adopted_files_are_never_changed(spark, tmp_path):
    source_dir = tmp_path / "source"
    create_df(spark, SCHEMA, *ORIGINAL_ROWS).write.parquet(str(source_dir))
    files_before = read_parquet_bytes(source_dir)
    table = VersionedTable(spark, str(tmp_path / "table")).adopt(str(source_dir))
    assert patch_table(table, create_df(spark, SCHEMA, ("a", 7)), "emp_id") is True
    assert collect_sorted_rows(table.read()) == [("a", 7), ("b", 2)]
    assert read_parquet_bytes(source_dir) == files_before


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(add(1))
    assert collect_sorted_rows(snapshot_df) == ORIGINAL_ROWS


def test_failed_write_logs_raises_and_leaves_table_unchanged(spark, table, caplog):
    overflow_df = spark.range(1).selectExpr(
        "'a' AS emp_id", "id + 9999999999 AS salary"
    )
    with pytest.raises(Exception, match="column `salary` cannot hold"):
        patch_table(table, overflow_df, "emp_id")
    assert f"update of {table.name} failed" in caplog.text
    assert (table.version().number, collect_sorted_rows(table.read())) == (
        1,
        ORIGINAL_ROWS,
    )


def test_rejected_update_writes_no_files(spark, table, tmp_path):
    files_before = read_parquet_bytes(tmp_path)
    with pytest.raises(DuplicateKeyError):
        patch_table(table, create_df(spark, SCHEMA, ("a", 3), ("a", 3)), "emp_id")
    assert read_parquet_bytes(tmp_path) == files_before


def test_orphan_files_from_interrupted_runs_are_never_published(table, monkeypatch):
    snapshot = table.snapshot()
    table.stage(add(100)(snapshot.rows), snapshot)

    def raise_interrupted(version):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(table, "_claim", raise_interrupted)
        table.overwrite(add(200))
    assert collect_sorted_rows(table.read()) == ORIGINAL_ROWS
    table.overwrite(add(1))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3)]


def test_gate_counts_every_violation_and_blocks_publishing(spark, table):
    gate = PublishGate(SALARY_LIST_SCHEMA)
    rule = UpdateRule("emp_id", mode="replace", on_duplicate="fan_out")
    with pytest.raises(CheckFailedError, match="row_count"):
        update_table(
            table, create_df(spark, SCHEMA, ("a", None), ("a", None)), rule, check=gate
        )
    assert gate.violations == {
        "row_count": 1,
        "emp_id_not_null": 0,
        "salary_not_null": 2,
    }
    assert collect_sorted_rows(table.read()) == ORIGINAL_ROWS


def test_publish_rejects_stale_snapshot(table):
    stale_snapshot = table.snapshot()
    staged = table.stage(add(100)(stale_snapshot.rows), stale_snapshot)
    table.overwrite(add(1))
    with pytest.raises(ConcurrentUpdateError):
        table.publish(staged, stale_snapshot)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3)]


def test_concurrent_writers_do_not_lose_updates(spark, table):
    amounts = [10, 100, 1_000, 10_000]
    staging_barrier = Barrier(len(amounts))

    def run_job(amount):
        wait_once = iter([staging_barrier.wait])
        VersionedTable(spark, table.name).overwrite(
            add(amount), check=lambda old, new: next(wait_once, lambda: None)()
        )

    with ThreadPoolExecutor(len(amounts)) as pool:
        list(pool.map(run_job, amounts))
    assert (table.version().number, collect_sorted_rows(table.read())) == (
        5,
        [("a", 11_111), ("b", 11_112)],
    )


def test_successive_rollbacks_restore_earlier_rows_and_notes(table):
    for step in (1, 2):
        snapshot = table.snapshot()
        table.publish(
            table.stage(add(10)(snapshot.rows), snapshot),
            snapshot,
            notes={"step": step},
        )
    table.overwrite(add(10))
    assert table.version().notes == {"step": 2}
    table.rollback()
    table.rollback()
    assert (collect_sorted_rows(table.read()), table.version().notes) == (
        [("a", 11), ("b", 12)],
        {"step": 1},
    )
    table.rollback()
    assert collect_sorted_rows(table.read()) == ORIGINAL_ROWS
    with pytest.raises(TableError, match="no earlier state"):
        table.rollback()


def test_append_preserves_existing_files_and_can_add_but_not_drop_columns(
    spark, table, tmp_path
):
    files_before = read_parquet_bytes(tmp_path)
    table.append(
        create_df(spark, f"{SCHEMA}, note string", ("c", 3, "new")), table.snapshot()
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, None),
        ("b", 2, None),
        ("c", 3, "new"),
    ]
    assert files_before.items() <= read_parquet_bytes(tmp_path).items()
    with pytest.raises(SchemaMismatchError, match="`note`"):
        table.append(create_df(spark, SCHEMA), table.snapshot())


def test_missing_table_or_version_raises_descriptive_error(spark, table, tmp_path):
    with pytest.raises(TableError, match="no table at"):
        VersionedTable(spark, str(tmp_path / "nothing")).read()
    with pytest.raises(TableError, match="not 2"):
        table.snapshot(2)


def test_files_staged_on_another_file_system_are_copied_to_table(
    table, tmp_path, monkeypatch
):
    moved_paths, original_move = [], FileSystem.move
    monkeypatch.setattr(FileSystem, "is_same_as", lambda self, other: False)
    monkeypatch.setattr(
        FileSystem,
        "move",
        lambda self, *paths: moved_paths.append(paths[0])
        or original_move(self, *paths),
    )
    table.overwrite(add(1), staging=str(tmp_path / "elsewhere"))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3)]
    assert all(source.startswith(table.name) for source in moved_paths)
    assert not read_parquet_bytes(tmp_path / "elsewhere")


def test_dry_run_report_matches_actual_update(spark, table):
    update_args = (
        create_df(spark, SCHEMA, ("a", 1), ("b", 5), ("c", 9)),
        UpdateRule("emp_id"),
    )
    dry_run_report = rehearse_update(table, *update_args)
    assert table.version().number == 1
    assert dry_run_report == update_table(table, *update_args)


def test_revert_preserves_changes_from_later_versions(spark, tmp_path):
    schema = "id int, v int, w map<int,int>"
    initial_rows = [(1, 1, {1: 1}), (2, None, None), (3, 3, None)]
    bad_rows = [(1, None, {9: 9}), (2, 9, {9: 9}), (3, 3, None)]
    later_rows = [(1, None, {5: 5}), (2, 9, {9: 9}), (3, 5, None), (4, 4, None)]
    table = VersionedTable(spark, str(tmp_path))
    for rows in (initial_rows, bad_rows, later_rows):
        table.write(create_df(spark, schema, *rows))
    revert_version(table, 2, "ID", ["v", "W"])
    assert collect_sorted_rows(table.read()) == [
        (1, 1, {5: 5}),
        (2, None, None),
        (3, 5, None),
        (4, 4, None),
    ]


def test_revert_preserves_value_reapplied_by_later_run(spark, table):
    later_run = (create_df(spark, SCHEMA, ("a", 9)), UpdateRule("emp_id"))
    patch_table(table, create_df(spark, SCHEMA, ("a", 9), ("b", 9)), "emp_id")
    update_table(table, *later_run)
    revert_version(table, 2, "emp_id", ["salary"], later_runs=[later_run])
    assert collect_sorted_rows(table.read()) == [("a", 9), ("b", 2)]


def test_revert_reads_files_adopted_from_another_file_system(spark, tmp_path):
    create_df(spark, SCHEMA, *ORIGINAL_ROWS).write.parquet(f"{tmp_path}/source")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.adopted.link./in", tmp_path.as_uri()
    )
    table = VersionedTable(spark, f"{tmp_path}/table").adopt(
        "viewfs://adopted/in/source"
    )
    table.write(create_df(spark, SCHEMA, ("a", 9), ("b", 9)))
    revert_version(table, 2, "emp_id", ["salary"])
    assert collect_sorted_rows(table.read()) == ORIGINAL_ROWS


def test_revert_rejects_duplicate_row_ids(spark, table):
    table.write(create_df(spark, SCHEMA, ("a", 5), ("a", 6)))
    with pytest.raises(DuplicateKeyError, match="'emp_id': 'a'"):
        revert_version(table, 2, "emp_id", ["salary"])
    assert table.version().number == 2


@pytest.mark.parametrize("large_from", ["0", "1000000"])
@pytest.mark.parametrize("rows", [[], [("a", 1), ("nobody", 5)]])
def test_noop_update_reuses_existing_files(spark, table, rows, large_from):
    files_before = table.read().inputFiles()
    with settings(spark, {LARGE_TARGET_SETTING: large_from}):
        report = update_table(
            table, create_df(spark, SCHEMA, *rows), UpdateRule("emp_id")
        )
    assert (report.written_rows, report.matched_rows, report.changed_rows) == (
        2,
        len(rows) // 2,
        0,
    )
    assert table.read().inputFiles() == files_before
    assert len(read_parquet_bytes(table.name.removeprefix("file:"))) == len(
        files_before
    )


def test_empty_update_stages_no_rows(spark, table, monkeypatch):
    monkeypatch.delattr(VersionedTable, "_staged")
    assert patch_table(table, create_df(spark, SCHEMA), "emp_id")


def test_empty_update_still_validates_schema(spark, table):
    with pytest.raises(SchemaMismatchError, match="`bonus`"):
        patch_table(table, create_df(spark, "emp_id string, bonus int"), "emp_id")
    assert table.version().number == 1


def test_large_target_uses_only_provided_staging_directory(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.delattr("rowmend.sources.staging.shared_folder")
    with settings(spark, {LARGE_TARGET_SETTING: "0"}):
        patch_table(
            table,
            create_df(spark, SCHEMA, ("a", 7)),
            "emp_id",
            str(tmp_path / "staging"),
        )
        assert collect_sorted_rows(table.read()) == [("a", 7), ("b", 2)]
        revert_version(table, 2, "emp_id", ["salary"], str(tmp_path / "staging"))
    assert collect_sorted_rows(table.read()) == ORIGINAL_ROWS


def test_file_system_without_atomic_rename_is_read_only(spark, table, monkeypatch):
    monkeypatch.setattr(FileSystem, "scheme", "s3a")
    with pytest.raises(TableError, match="atomic folder rename"):
        table.overwrite(add(1))
    assert collect_sorted_rows(table.read()) == ORIGINAL_ROWS
    with settings(spark, {ATOMIC_RENAME_SETTING: "file,s3a"}):
        table.overwrite(add(1))


class TestKeepingFewVersions:
    @pytest.fixture
    def busy(self, spark, table):
        """Return a second writer that has published versions 2 to 5 of the table."""
        writer = VersionedTable(spark, table.name, keep=2)
        for _ in range(4):
            writer.overwrite(add(1))
        return writer

    def test_writer_deletes_only_its_own_expired_data(self, busy):
        assert [busy.snapshot(version).rows.count() for version in (1, 4, 5)] == [
            2,
            2,
            2,
        ]
        assert busy.unused_folders(keep=2) == busy.version(1).folders
        assert busy.unused_folders(keep=5) == []

    def test_rollback_stops_at_retention_limit(self, busy):
        busy.rollback()
        with pytest.raises(TableError, match="version 3 .* no longer kept"):
            busy.rollback()
        assert collect_sorted_rows(busy.read()) == [("a", 4), ("b", 5)]

    def test_retention_preserves_appended_rows(self, spark, tmp_path):
        log_table = VersionedTable(spark, str(tmp_path), keep=1).ensure(SCHEMA)
        for row in ORIGINAL_ROWS:
            log_table.append(create_df(spark, SCHEMA, row), log_table.snapshot())
        assert collect_sorted_rows(log_table.read()) == ORIGINAL_ROWS


class TestPartitions:
    @pytest.fixture
    def table(self, spark, tmp_path):
        df = create_df(
            spark,
            "part string, k int, v int",
            ("a/b", 1, 0),
            ("a/b", 2, 0),
            ("c d", 3, 0),
            (None, 4, 0),
        )
        return VersionedTable(spark, str(tmp_path / "table"), keep=2).create(
            df, partition_by="part"
        )

    def test_only_changed_partitions_are_rewritten(self, spark, table):
        unchanged_files = {
            path for path in table.read().inputFiles() if "part=c" in path
        }
        changed_counts = update_partitions(
            table,
            create_df(spark, "k int, v int", (1, 7), (3, 0), (4, 7)),
            UpdateRule("k"),
        )
        assert changed_counts == {"a/b": 1, None: 1}
        assert collect_sorted_rows(table.read()) == [
            ("a/b", 1, 7),
            ("a/b", 2, 0),
            ("c d", 3, 0),
            (None, 4, 7),
        ]
        assert (
            set(table.snapshot(1).rows.inputFiles()) & set(table.read().inputFiles())
            == unchanged_files
        )

    def test_unchanged_partitions_are_retained_after_version_expires(
        self, spark, table
    ):
        for value in (1, 2, 3):
            update_partitions(
                table, create_df(spark, "k int, v int", (3, value)), UpdateRule("k")
            )
        assert collect_sorted_rows(table.read()) == [
            ("a/b", 1, 0),
            ("a/b", 2, 0),
            ("c d", 3, 3),
            (None, 4, 0),
        ]
        assert table.unused_folders(keep=2) == []

    def test_partitions_are_pruned_by_update_keys(self, spark, table, tmp_path):
        for path in tmp_path.rglob("part=c*/*.parquet"):
            path.write_bytes(b"spoilt for the test")
        updates = create_df(
            spark, "PART string, k int, v int", ("a/b", 1, 7), (None, 4, 7)
        )
        assert update_partitions(table, updates, UpdateRule(["part", "k"])) == {
            "a/b": 1
        }

    def test_update_can_reference_more_partitions_than_table_has(self, spark, table):
        updates = create_df(
            spark,
            "part string, k int, v int",
            *[(part, 3, 7) for part in [*"mnopqrstuvwxyz", "c d"]],
        )
        assert update_partitions(table, updates, UpdateRule(["part", "k"])) == {
            "c d": 1
        }

    def test_noop_update_publishes_no_version(self, spark, table):
        assert (
            update_partitions(
                table, create_df(spark, "k int, v int", (1, 0)), UpdateRule("k")
            )
            == {}
        )
        assert table.version().number == 1

    def test_partition_column_update_is_rejected(self, spark, table):
        with pytest.raises(TableError, match="leaves alone"):
            update_partitions(
                table, create_df(spark, "k int, part string", (1, "z")), UpdateRule("k")
            )

    def test_full_overwrite_preserves_partitioning(self, spark, table):
        patch_table(table, create_df(spark, "k int, part string", (3, "z")), "k")
        assert collect_sorted_rows(table.read().filter("part = 'z'")) == [("z", 3, 0)]
        assert len(table.version().folders) == 3

    def test_configured_job_rewrites_only_changed_partitions(
        self, spark, table, tmp_path
    ):
        create_df(spark, "k int, v int", (1, 0), (3, 7)).write.parquet(
            f"{tmp_path}/updates"
        )
        unchanged_files = {
            path for path in table.read().inputFiles() if "part=c" not in path
        }
        job_config = {
            "target": table.name,
            "updates": f"{tmp_path}/updates",
            "keys": ["k"],
        }
        assert run_updates(spark, {"jobs": {"job": job_config}}) == [
            ("job", "ok", 4, 1)
        ]
        assert (
            set(table.snapshot(1).rows.inputFiles()) & set(table.read().inputFiles())
            == unchanged_files
        )

    def test_check_receives_all_partitions(self, spark, table):
        checked_rows = []
        update_args = (create_df(spark, "k int, v int", (3, 7)), UpdateRule("k"))
        update_table(
            table,
            *update_args,
            check=lambda old, new: checked_rows.extend(collect_sorted_rows(new)),
        )
        assert (
            checked_rows
            == collect_sorted_rows(table.read())
            == [("a/b", 1, 0), ("a/b", 2, 0), ("c d", 3, 7), (None, 4, 0)]
        )

    def test_reads_only_selected_partitions(self, table):
        assert collect_sorted_rows(
            table.partitions(["a/b", None, "absent"]).rows.select("k")
        ) == [(1,), (2,), (4,)]

    def test_empty_string_partition_value_is_rejected(self, spark, table):
        with pytest.raises(TableError, match="`part` cannot hold empty text"):
            patch_table(table, create_df(spark, "k int, part string", (3, "")), "k")
        assert table.version().number == 1

    def test_file_count_does_not_grow_with_task_count(self, spark, tmp_path):
        df = spark.range(2_000, numPartitions=16).selectExpr(
            "id % 3 AS part", "id AS k", "0 AS v"
        )
        table = VersionedTable(spark, str(tmp_path)).create(df, partition_by="part")
        shuffle_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
        with settings(spark, shuffle_conf):
            patch_table(table, df.selectExpr("k", "1 AS v"), "k")
        assert len(table.read().inputFiles()) == 3
