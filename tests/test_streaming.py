"""Streaming tests for late data, duplicate delivery and crash recovery."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rowmend import UpdateRule, VersionedTable
from rowmend.operators.secrets import STORE_SCHEMA, encrypt_requests
from rowmend.plans.conventions import FEED_ORDER, LATEST_CHANGE_RULE
from rowmend.plans.secrets.store import SecretStore, decrypt_latest_secrets
from rowmend.sources.staging import stage
from rowmend.streaming.inbox import Inbox
from rowmend.streaming.monitor import build_daily_counts_writer
from rowmend.streaming.secrets import (
    REQUEST_SCHEMA,
    ENCRYPTED_REQUEST_SCHEMA,
    build_secret_store_writer,
)
from rowmend.streaming.updates import (
    build_null_fill_writer,
    keep_updated,
    stream_replace_payroll,
)
from tests.support import at, get_final_plan, create_df, collect_sorted_rows

EMPLOYEE_SCHEMA = "emp_id string, name string, salary int, department string"
FEED_SCHEMA = f"update_id bigint, {EMPLOYEE_SCHEMA}, changed_at timestamp, received_at timestamp, batch_id bigint"


def update(
    update_id, emp_id, changed_at, name=None, salary=None, received_at=at(9), batch_id=1
):
    return (update_id, emp_id, name, salary, None, changed_at, received_at, batch_id)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, f"{tmp_path}/inbox", FEED_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: VersionedTable(spark, f"{tmp_path}/{name}")


def feed(inbox, writer, *rows):
    inbox.deliver(create_df(inbox.spark, inbox.schema, *rows))
    inbox.drain(writer)


def crash_after_publish_and_restart(inbox, writer, table, monkeypatch, *rows):
    """Fail the stream between the commit to ``table`` and the checkpoint commit, then restart it."""
    original_claim = table._claim

    def claim_and_fail(version):
        original_claim(version)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(table, "_claim", claim_and_fail)
        feed(inbox, writer, *rows)
    inbox.drain(writer)


def test_late_update_sets_only_columns_without_newer_values(
    spark, inbox, table, monkeypatch
):
    employees = table("staff").create(
        create_df(spark, EMPLOYEE_SCHEMA, ("a", "Ann", 1, "Law"))
    )
    writer = keep_updated(
        inbox.stream(),
        employees,
        replace(LATEST_CHANGE_RULE, on_duplicate="latest_per_column"),
    )
    feed(inbox, writer, update(1, "a", at(5), salary=5))
    assert collect_sorted_rows(employees.read()) == [("a", "Ann", 5, "Law")]
    crash_after_publish_and_restart(
        inbox,
        writer,
        employees,
        monkeypatch,
        update(2, "a", at(2), name="Anna", salary=2),
    )
    assert collect_sorted_rows(employees.read()) == [("a", "Anna", 5, "Law")]


def test_late_update_does_not_overwrite_newer_replace(spark, inbox, table):
    employees = table("staff").create(
        create_df(spark, EMPLOYEE_SCHEMA, ("a", "Ann", 1, "Law"))
    )
    writer = keep_updated(
        inbox.stream(), employees, replace(LATEST_CHANGE_RULE, mode="replace")
    )
    feed(inbox, writer, update(1, "a", at(5), salary=5))
    feed(inbox, writer, update(2, "a", None, name="Anna"))
    assert collect_sorted_rows(employees.read()) == [("a", None, 5, None)]


def test_late_update_does_not_overwrite_null_set_by_field_mask(spark, tmp_path, table):
    inbox = Inbox(
        spark, f"{tmp_path}/inbox", "k int, v int, w int, said array<string>, at int"
    )
    target = table("target").create(create_df(spark, "k int, v int, w int", (1, 0, 0)))
    rule = UpdateRule(
        "k",
        mode="replace",
        on_duplicate="latest_per_column",
        order_by="at",
        field_mask="said",
    )
    writer = keep_updated(inbox.stream(), target, rule)
    feed(inbox, writer, (1, None, None, ["v"], 2))
    assert collect_sorted_rows(target.read()) == [(1, None, 0)]
    feed(inbox, writer, (1, 5, 5, ["v", "w"], 1))
    assert collect_sorted_rows(target.read()) == [(1, None, 5)]


def test_micro_batch_rewrites_only_changed_partitions(spark, inbox, table):
    df = create_df(
        spark,
        f"{EMPLOYEE_SCHEMA}, site string",
        ("a", "Ann", 1, "Law", "north"),
        ("b", "Bo", 2, "Ops", "south"),
    )
    employees = table("staff").create(df, partition_by="site")
    writer = keep_updated(
        inbox.stream(),
        employees,
        replace(LATEST_CHANGE_RULE, on_duplicate="latest_per_column"),
    )
    feed(inbox, writer, update(1, "a", at(5), salary=5))
    assert collect_sorted_rows(employees.read().select("emp_id", "salary")) == [
        ("a", 5),
        ("b", 2),
    ]
    (unchanged_partition,) = set(employees.version(1).folders) & set(
        employees.version().folders
    )
    assert unchanged_partition.endswith("site=south")


def test_rejects_rule_that_depends_on_batch_boundaries(inbox, table):
    with pytest.raises(ValueError, match="latest_per_column"):
        keep_updated(inbox.stream(), table("staff"), LATEST_CHANGE_RULE)


def test_earlier_update_corrects_filled_value_but_not_original_value(
    spark, inbox, table, monkeypatch
):
    records_df = create_df(
        spark,
        "record_id int, emp_id string, salary int",
        (1, "a", None),
        (2, "a", 7),
        (3, "b", None),
    )
    master = table("master").create(records_df)
    fills = table("fills")

    def build_writer():
        return build_null_fill_writer(
            inbox.stream(), master, fills, "record_id", ["emp_id"], "salary", FEED_ORDER
        )

    feed(
        inbox,
        build_writer(),
        update(1, "a", None, salary=9),
        update(2, "a", at(5), salary=5),
        update(3, "b", at(1)),
    )
    assert collect_sorted_rows(master.read()) == [
        (1, "a", 5),
        (2, "a", 7),
        (3, "b", None),
    ]
    crash_after_publish_and_restart(
        inbox, build_writer(), fills, monkeypatch, update(4, "a", at(2), salary=2)
    )
    assert collect_sorted_rows(master.read()) == [
        (1, "a", 2),
        (2, "a", 7),
        (3, "b", None),
    ]
    assert collect_sorted_rows(fills.read().select("record_id", "update_id")) == [
        (1, 4),
        (3, None),
    ]


def test_updates_are_counted_exactly_once(spark, inbox, table, monkeypatch):
    seen_ids, counts = table("seen"), table("counts")
    batches_df = create_df(
        spark, "batch_id bigint, source_system string", (1, "payroll")
    )
    writer = build_daily_counts_writer(
        inbox.stream(),
        batches_df,
        create_df(spark, "emp_id string", ["a"], ["a"]),
        seen_ids,
        counts,
    )
    first_update = update(1, "a", at(8))
    other_day_update = update(2, None, None, received_at=at(3), batch_id=7)
    feed(inbox, writer, first_update, first_update, other_day_update)
    crash_after_publish_and_restart(
        inbox, writer, seen_ids, monkeypatch, first_update, update(3, "b", at(7, 23))
    )
    assert collect_sorted_rows(counts.read()) == [
        (date(2025, 1, 3), "unlisted", 1, 1, 0),
        (date(2025, 1, 9), "payroll", 2, 1, 1),
    ]


def test_daily_counts_prune_unaffected_partitions(spark, inbox, table, tmp_path):
    seen_ids, counts = table("seen"), table("counts")
    batches_df = create_df(spark, "batch_id bigint, source_system string")
    writer = build_daily_counts_writer(
        inbox.stream(), batches_df, create_df(spark, "emp_id string"), seen_ids, counts
    )
    feed(inbox, writer, update(1, "a", None, received_at=at(3)), update(2, "a", None))
    (unaffected_file,) = tmp_path.glob("seen/data/*/received_day=2025-01-03/*.parquet")
    unaffected_file.write_bytes(b"spoilt for the test")
    feed(inbox, writer, update(3, "a", None))
    assert collect_sorted_rows(counts.read().select("received_day", "updates")) == [
        (date(2025, 1, 3), 1),
        (date(2025, 1, 9), 2),
    ]
    assert len(seen_ids.version().folders) == 2


def test_daily_counts_do_not_broadcast_seen_ids_or_employees(
    spark, inbox, table, monkeypatch
):
    broadcast_keys = []

    def spy_stage(df, staging_dir):
        broadcast_keys.append(
            re.findall(r"BroadcastHashJoin \[(?:greatest\()?(\w+)", get_final_plan(df))
        )
        return stage(df, staging_dir)

    monkeypatch.setattr("rowmend.streaming.monitor.stage", spy_stage)
    seen_ids, counts = table("seen"), table("counts")
    batches_df = create_df(
        spark, "batch_id bigint, source_system string", (1, "payroll")
    )
    writer = build_daily_counts_writer(
        inbox.stream(),
        batches_df,
        create_df(spark, "emp_id string", ["a"]),
        seen_ids,
        counts,
    )
    feed(inbox, writer, update(1, "a", None))
    feed(inbox, writer, update(1, "a", None), update(2, "b", at(1)))
    assert broadcast_keys == [["batch_id"], ["batch_id"]]
    assert collect_sorted_rows(counts.read()) == [
        (date(2025, 1, 9), "payroll", 2, 1, 1)
    ]


def test_payroll_stream_does_not_rewrite_uncorrected_partitions(spark, data_dir):
    corrections_df = spark.read.parquet(f"{data_dir}/payroll_corrections.parquet")
    corrected_partitions = {
        f"pay_period={period}"
        for (period,) in corrections_df.select("pay_period").distinct().collect()
    }
    partition_dirs = {
        tuple(path.split("/")[-3:-1])
        for path in stream_replace_payroll(spark, data_dir).inputFiles()
    }
    (initial_write_dir,) = {
        write_dir
        for write_dir, partition in partition_dirs
        if partition not in corrected_partitions
    }
    assert {write_dir for write_dir, _ in partition_dirs} > {initial_write_dir}


def test_new_process_resumes_pending_secret_requests(spark, tmp_path, table):
    # The key and secrets are dummy test data.
    keys_df = create_df(
        spark,
        "key_id string, key_version bigint, key_bytes binary",
        ("k", 1, bytes(32)),
    )

    def create_inbox():
        return Inbox(spark, f"{tmp_path}/inbox", ENCRYPTED_REQUEST_SCHEMA)

    for request in [(1, "s", "k", "one", at(1)), (2, "s", "k", "two", at(2))]:
        create_inbox().deliver(
            encrypt_requests(create_df(spark, REQUEST_SCHEMA, request), keys_df)
        )
        create_inbox().drain(
            build_secret_store_writer(
                create_inbox().stream(), SecretStore(table("store"), table("refused"))
            )
        )
    assert collect_sorted_rows(
        decrypt_latest_secrets(table("store").read(), keys_df)
    ) == [("s", 2, True, "two")]


def test_secrets_are_stored_exactly_once(spark, tmp_path, table, monkeypatch):
    # The key and secrets are dummy test data.
    keys_df = create_df(
        spark,
        "key_id string, key_version bigint, key_bytes binary",
        ("k", 1, bytes(32)),
    )
    first_request = (1, "s", "k", "one", at(2))
    second_request = (2, "s", "k", "two", at(1))
    inbox = Inbox(spark, f"{tmp_path}/inbox", REQUEST_SCHEMA)
    versions = table("store").ensure(STORE_SCHEMA)
    writer = build_secret_store_writer(
        inbox.stream(), SecretStore(versions, table("refused")), keys_df
    )
    feed(inbox, writer, first_request)
    first_stored_row = versions.read().first()
    crash_after_publish_and_restart(
        inbox, writer, versions, monkeypatch, first_request, second_request
    )
    assert collect_sorted_rows(versions.read().select("request_id", "version_no")) == [
        (1, 1),
        (2, 2),
    ]
    assert first_stored_row in versions.read().collect()


def test_backfill_delivers_each_row_once_in_ascending_batches(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path), "id bigint")
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(sorted(row.id for row in batch_df.collect()))

    inbox.backfill(
        spark.range(90), "id", inbox.stream().writeStream.foreachBatch(collect_batch)
    )
    assert len(batches) == 3
    assert sum(batches, []) == list(range(90))
