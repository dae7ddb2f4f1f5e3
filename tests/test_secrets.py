"""Tests for the secret store and column encryption. All keys and secrets are dummy test data."""

import base64
import os
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowmend import (
    ProtectedTable,
    UpdateRule,
    VersionedTable,
    column_key,
    protect,
    unprotect,
    update_protected,
)
from rowmend.errors import MissingKeyError, SchemaMismatchError, TableError
from rowmend.functions.text import from_base64, to_base64
from rowmend.operators.secrets import STORE_SCHEMA
from rowmend.operators.sizing import LARGE_TARGET_SETTING
from rowmend.plans.revert import revert_version
from rowmend.plans.secrets import columns, store
from rowmend.plans.table_update import update_table, update_table_sql
from rowmend.sources.staging import StagedData
from rowmend.streaming.secrets import REQUEST_SCHEMA, stream_store_secrets
from tests.support import (
    at,
    database,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
    sort_rows,
)
from tests.vault import Vault, digest

KEY_SCHEMA = "key_id string, key_version bigint, key_bytes binary"


@pytest.fixture(scope="session")
def vault(spark, any_data_dir):
    return Vault(spark, any_data_dir)


@pytest.fixture
def keys(spark):
    versions = [
        ("k", 1, os.urandom(32)),
        ("k", 2, os.urandom(32)),
        ("k", 3, os.urandom(16)),
        ("k", 4, None),
    ]
    return create_df(spark, KEY_SCHEMA, *versions, ("gone", 1, None))


def test_named_secret_is_decrypted_only_with_matching_key_id(
    spark, any_data_dir, vault
):
    expected = []
    for secret_id, key_id in {
        (request["secret_id"], request["key_id"]) for request in vault.requests
    }:
        if secret_id is None or key_id is None:
            continue
        if not (latest := vault.latest.get(secret_id)):
            expected.append((secret_id, key_id, None, "not_found", None))
        elif latest["key_id"] != key_id:
            expected.append(
                (secret_id, key_id, latest["version_no"], "wrong_key", None)
            )
        else:
            status = "ok" if latest["status"] == "ok" else "unreadable"
            expected.append(
                (secret_id, key_id, latest["version_no"], status, latest["text"])
            )
    assert collect_sorted_rows(
        store.retrieve_named_secrets(spark, any_data_dir)
    ) == sort_rows(expected)


def test_audit_reports_status_of_each_version(spark, any_data_dir, vault):
    expected = [
        (
            v["secret_id"],
            v["version_no"],
            v["status"],
            None if v["text"] is None else len(v["text"].encode()),
        )
        for v in vault.versions
    ]
    assert collect_sorted_rows(
        store.audit_secret_versions(spark, any_data_dir)
    ) == sort_rows(expected)


def test_retrieval_returns_latest_plaintext_or_null(spark, any_data_dir, vault):
    expected = [
        (v["secret_id"], v["version_no"], v["status"] == "ok", v["text"])
        for v in vault.latest.values()
    ]
    assert collect_sorted_rows(
        store.retrieve_secrets(spark, any_data_dir)
    ) == sort_rows(expected)


def test_reused_secrets_are_grouped_by_plaintext(spark, any_data_dir, vault):
    ids_by_plaintext = defaultdict(list)
    for secret_id, version in vault.latest.items():
        ids_by_plaintext[version["text"]].append(secret_id)
    groups = [
        group
        for text, group in ids_by_plaintext.items()
        if text is not None and len(group) > 1
    ]
    expected = [
        (name, vault.last_number(name), min(group), len(group))
        for group in groups
        for name in group
    ]
    assert collect_sorted_rows(
        store.find_reused_secrets(spark, any_data_dir)
    ) == sort_rows(expected)


def test_stored_requests_get_sequential_versions_and_decrypt_correctly(
    spark, any_data_dir, vault
):
    rows = store.store_secrets(spark, any_data_dir).collect()
    assert len(rows) == len({row.payload for row in rows}) == len(vault.accepted)
    rows_by_request_id = {row.request_id: row for row in rows}
    latest_versions = {}
    for request in vault.accepted:
        row, secret_id, key_id = (
            rows_by_request_id[request["request_id"]],
            request["secret_id"],
            request["key_id"],
        )
        latest_versions[secret_id] = (
            latest_versions.get(secret_id, vault.last_number(secret_id)) + 1
        )
        assert row[1:5] == (
            secret_id,
            latest_versions[secret_id],
            key_id,
            vault.current[key_id],
        )
        assert vault.open(row.payload, key_id, row.key_version) == (
            "ok",
            request["secret_text"],
        )
        assert (
            row.payload_length == len(row.payload) == len("".join(row.payload.split()))
        )


def test_streamed_requests_are_stored_exactly_once_without_version_gaps(
    spark, any_data_dir, vault
):
    result_df = stream_store_secrets(spark, any_data_dir)
    expected = [
        (
            r["request_id"],
            r["secret_id"],
            r["key_id"],
            vault.current[r["key_id"]],
            digest(r["secret_text"]),
        )
        for r in vault.accepted
    ]
    assert collect_sorted_rows(result_df.drop("version_no")) == sort_rows(expected)
    for secret_id, version_numbers in (
        result_df.groupBy("secret_id").agg(F.collect_list("version_no")).collect()
    ):
        first_version = vault.last_number(secret_id) + 1
        assert sorted(version_numbers) == list(
            range(first_version, first_version + len(version_numbers))
        )


def test_reencryption_rotates_readable_secrets_and_preserves_plaintext(
    spark, any_data_dir, vault
):
    rows = store.reencrypt_secrets(spark, any_data_dir).collect()
    assert len(rows) == len(vault.versions)
    rows_by_version = {(row.secret_id, row.version_no): row for row in rows}
    for old in vault.versions:
        row = rows_by_version[old["secret_id"], old["version_no"]]
        assert (row.key_id, row.text_sha256) == (old["key_id"], digest(old["text"]))
        if old["status"] == "ok" and old["key_version"] != vault.current[old["key_id"]]:
            assert (row.outcome, row.key_version) == (
                "reencrypted",
                vault.current[old["key_id"]],
            )
            assert vault.open(row.payload, row.key_id, row.key_version) == (
                "ok",
                old["text"],
            )
        else:
            outcome = "current" if old["status"] == "ok" else "unreadable"
            assert (row.outcome, row.key_version, row.payload) == (
                outcome,
                old["key_version"],
                old["payload"],
            )


def test_encrypted_employee_columns_round_trip(spark, any_data_dir, vault):
    result_df = columns.protect_employee_columns(spark, any_data_dir)
    expected = database(any_data_dir).sql(
        "SELECT record_id, national_id, bank_account, notes FROM employee_master"
    )
    assert collect_sorted_rows(result_df.select(expected.columns)) == sort_rows(
        expected.fetchall()
    )
    non_null_rows = result_df.filter("national_id IS NOT NULL").collect()
    assert len({row.national_id_protected for row in non_null_rows}) == len(
        non_null_rows
    )
    for row in non_null_rows:
        assert row.key_version == vault.current["hr-columns"]
        assert vault.open(row.national_id_protected, "hr-columns", row.key_version) == (
            "ok",
            row.national_id,
        )


@pytest.mark.parametrize(
    "job",
    [
        store.store_secrets,
        store.reencrypt_secrets,
        store.find_reused_secrets,
        stream_store_secrets,
    ],
)
def test_plaintext_and_keys_do_not_leak_into_files_or_plans(spark, data_dir, job):
    vault = Vault(spark, data_dir)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    outputs = [get_final_plan(job(spark, data_dir)).encode()]
    for path in set(checkpoint_dir.rglob("*")) - existing_paths:
        if path.suffix == ".parquet":
            values = [
                value
                for row in pq.ParquetFile(path).read().to_pylist()
                for value in row.values()
            ]
            outputs += [
                value if isinstance(value, bytes) else str(value).encode()
                for value in values
            ]
        elif path.is_file():
            outputs.append(path.read_bytes())
    plaintexts = [request["secret_text"] for request in vault.requests] + [
        version["text"] for version in vault.versions
    ]
    sensitive_values = [text.encode() for text in plaintexts if len(text or "") > 15]
    sensitive_values += [
        encoded
        for key in vault.keys.values()
        for encoded in (key, key.hex().upper().encode())
    ]
    combined_output = b"\0".join(outputs)
    assert not [secret for secret in sensitive_values if secret in combined_output]


def test_requests_are_deduplicated_and_rejections_omit_plaintext(spark, tmp_path, keys):
    versions = VersionedTable(spark, f"{tmp_path}/store").ensure(STORE_SCHEMA)
    secret_store = store.SecretStore(
        versions, VersionedTable(spark, f"{tmp_path}/refused")
    )
    first_batch = [
        (1, "s", "k", "one", at(1)),
        (2, None, "k", "x", at(1)),
        (3, "s", "k", None, at(1)),
    ]
    second_batch = [(4, "s", "gone", "x", at(1)), (5, "s", "k", "", at(2))]
    secret_store.add(create_df(spark, REQUEST_SCHEMA, *first_batch, *first_batch), keys)
    secret_store.add(
        create_df(spark, REQUEST_SCHEMA, *first_batch, *second_batch), keys
    )
    assert collect_sorted_rows(
        versions.read().select("request_id", "version_no", "key_version")
    ) == [(1, 1, 2), (5, 2, 2)]
    assert collect_sorted_rows(store.decrypt_latest_secrets(versions.read(), keys)) == [
        ("s", 2, True, "")
    ]
    rejected_df = secret_store.refused.read()
    assert "secret_text" not in rejected_df.columns
    assert collect_sorted_rows(rejected_df.select("request_id", "refusal")) == [
        (2, "no_secret_id"),
        (3, "no_text"),
        (4, "no_key"),
    ]


def test_versions_are_renumbered_after_concurrent_write(
    spark, tmp_path, keys, monkeypatch
):
    VersionedTable(spark, f"{tmp_path}/store").ensure(STORE_SCHEMA)
    slow_writer, fast_writer = [
        store.SecretStore(
            VersionedTable(spark, f"{tmp_path}/store"),
            VersionedTable(spark, f"{tmp_path}/refused"),
        )
        for _ in range(2)
    ]
    original_append = slow_writer.versions.append

    def append_after_concurrent_write(*args):
        monkeypatch.undo()
        fast_writer.add(
            create_df(spark, REQUEST_SCHEMA, (2, "s", "k", "fast", at(2))), keys
        )
        original_append(*args)

    monkeypatch.setattr(slow_writer.versions, "append", append_after_concurrent_write)
    slow_writer.add(
        create_df(spark, REQUEST_SCHEMA, (1, "s", "k", "slow", at(1))), keys
    )
    assert collect_sorted_rows(
        slow_writer.versions.read().select("version_no", "request_id")
    ) == [(1, 2), (2, 1)]


@pytest.mark.parametrize("wrapping", ["true", "false"])
def test_to_base64_matches_python_without_line_breaks(spark, wrapping):
    samples = [os.urandom(size) for size in (0, 1, 57, 58, 5_000)]
    with settings(spark, {"spark.sql.chunkBase64String.enabled": wrapping}):
        result_df = create_df(spark, "data binary", *zip(samples)).select(
            to_base64(F.col("data"))
        )
        assert [text for (text,) in result_df.collect()] == [
            base64.b64encode(data).decode() for data in samples
        ]


def test_from_base64_decodes_only_padded_standard_base64(spark):
    cases = {
        "": b"",
        "QQ==": b"A",
        "QU\r\nI=\n": b"AB",
        "QQ": None,
        "Q===": None,
        "QQ==QQ==": None,
        "QU I": None,
    }
    result_df = create_df(spark, "text string", *zip(cases)).select(
        from_base64(F.col("text"))
    )
    assert [data for (data,) in result_df.collect()] == list(cases.values())


def test_missing_or_wrong_key_raises(spark, keys):
    with pytest.raises(MissingKeyError, match="'gone'"):
        column_key(keys, "gone")
    encrypted_df = protect(
        create_df(spark, "v string", ["text"]), ["V"], column_key(keys, "k")
    )
    assert collect_sorted_rows(
        unprotect(encrypted_df, ["v"], column_key(keys, "k", 2))
    ) == [("text",)]
    with pytest.raises(PySparkException, match="AES"):
        unprotect(encrypted_df, ["v"], column_key(keys, "k", 1)).collect()


def test_invalid_utf8_round_trips_without_error(spark, keys):
    key = column_key(keys, "k")
    latin1_df = spark.sql("SELECT CAST(X'5A6FEB' AS STRING) AS v")
    assert collect_sorted_rows(
        unprotect(protect(latin1_df, ["v"], key), ["v"], key).select(F.hex("v"))
    ) == [("5A6FEB",)]


def test_column_key_does_not_leak_into_plan(spark, keys):
    encrypted_df = protect(spark.range(1), ["id"], column_key(keys, "k"))
    plans = get_final_plan(encrypted_df) + encrypted_df._jdf.queryExecution().toString()
    assert keys.filter("key_version = 2").first().key_bytes.hex() not in plans.lower()


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("patch", ["1", "9", "9", "4"]),
        ("fill_null", ["1", "2", "9", "4"]),
        ("replace", ["1", "9", "9", None]),
    ],
)
def test_only_changed_values_are_reencrypted(spark, tmp_path, keys, mode, expected):
    key = column_key(keys, "k")
    plaintexts = ["1", "2", None, "4"]
    encrypted_df = protect(
        create_df(spark, "k int, v string", *enumerate(plaintexts)), ["v"], key
    )
    stored_df = VersionedTable(spark, str(tmp_path)).create(encrypted_df).read()
    updates_df = create_df(spark, "k int, v int", (0, 1), (1, 9), (2, 9), (3, None))
    updated_df = update_protected(
        stored_df, updates_df, UpdateRule("k", mode=mode), key
    )
    assert collect_sorted_rows(unprotect(updated_df, ["v"], key)) == list(
        enumerate(expected)
    )
    payload_unchanged = [
        old == new
        for old, new in zip(
            collect_sorted_rows(stored_df), collect_sorted_rows(updated_df)
        )
    ]
    assert payload_unchanged == [old == new for old, new in zip(plaintexts, expected)]


class TestProtectedTable:
    SCHEMA = "k int, pay decimal(6,2), born date, site string"
    ROWS = [(1, Decimal("7.00"), date(1990, 1, 2), "north"), (2, None, None, "south")]

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path))

    @pytest.fixture
    def protected(self, spark, table, keys):
        """Return a table encrypted with key version 1 and opened with all key versions."""
        df = create_df(spark, self.SCHEMA, *self.ROWS)
        ProtectedTable(table, keys.filter("key_version = 1")).create(
            df, ["PAY", "born"], "k"
        )
        return ProtectedTable(table, keys)

    def test_read_restores_values_and_types_given_only_keys(
        self, spark, table, protected
    ):
        assert dict(table.read().dtypes)["pay"] == "string"
        assert protected.read().dtypes == create_df(spark, self.SCHEMA).dtypes
        assert collect_sorted_rows(protected.read()) == self.ROWS

    def test_update_handles_plaintext_and_encrypted_columns_and_compares_typed_values(
        self, spark, table, protected
    ):
        original_ciphertext = table.read().filter("k = 1").first().pay
        updates_df = create_df(
            spark,
            "k int, pay string, site string",
            (1, "007", "west"),
            (2, "1.5", None),
        )
        protected.update(updates_df, UpdateRule("k"))
        assert collect_sorted_rows(protected.read().drop("born")) == [
            (1, Decimal("7.00"), "west"),
            (2, Decimal("1.50"), "south"),
        ]
        assert table.read().filter("site = 'west'").first().pay == original_ciphertext

    def test_large_table_update_does_not_stage_plaintext(
        self, spark, protected, monkeypatch
    ):
        staged_rows = []
        monkeypatch.setattr(
            StagedData,
            "discard",
            lambda self: staged_rows.extend(self.read().collect()),
        )
        updates_df = create_df(
            spark, "k int, pay string, born date", (2, "1234.56", date(1999, 9, 9))
        )
        with settings(spark, {LARGE_TARGET_SETTING: "0"}):
            protected.update(
                updates_df,
                UpdateRule("k", "pay", on_duplicate="latest", order_by="born"),
            )
        assert protected.read().filter("k = 2").first().pay == Decimal("1234.56")
        (staged_row,) = staged_rows
        assert staged_row.asDict().keys() == {"k", "pay"}
        assert "1234.56" not in staged_row.pay

    def test_rejects_uncastable_value_and_encrypted_join_key(
        self, spark, table, protected
    ):
        with pytest.raises(PySparkException, match="column `pay` cannot hold"):
            protected.update(
                create_df(spark, "k int, pay string", (1, "61k")), UpdateRule("k")
            )
        with pytest.raises(ValueError, match="cannot serve as a key"):
            protected.update(
                create_df(spark, "pay int, site string", (7, "west")), UpdateRule("pay")
            )
        assert table.version().number == 1

    def test_rotation_replaces_old_key_version_and_rollback_restores_it(
        self, table, keys, protected
    ):
        assert [protected.rotate(), protected.rotate()] == [True, False]
        assert (
            collect_sorted_rows(
                ProtectedTable(table, keys.filter("key_version = 2")).read()
            )
            == self.ROWS
        )
        table.rollback()
        assert (protected.key_version(), collect_sorted_rows(protected.read())) == (
            1,
            self.ROWS,
        )

    @pytest.mark.parametrize("update", [update_table, update_table_sql])
    def test_regular_update_can_modify_only_unencrypted_columns(
        self, spark, table, protected, update
    ):
        with pytest.raises(TableError, match="`pay` is encrypted"):
            update(
                table.name,
                create_df(spark, "k int, PAY int", (1, 750)),
                UpdateRule("k"),
            )
        assert table.version().number == 1
        update(
            table.name,
            create_df(spark, "k int, site string", (2, "west")),
            UpdateRule("k"),
        )
        assert collect_sorted_rows(protected.read()) == [
            self.ROWS[0],
            (2, None, None, "west"),
        ]

    def test_revert_requires_same_key_version(self, spark, table, protected):
        protected.update(create_df(spark, "k int, pay int", (1, 9)), UpdateRule("k"))
        revert_version(table, 2, "k", ["pay"])
        protected.rotate()
        for version_number in (2, 4):
            with pytest.raises(
                TableError, match="`pay` is encrypted under another key version"
            ):
                revert_version(table, version_number, "k", ["pay"])
        assert (table.version().number, collect_sorted_rows(protected.read())) == (
            4,
            self.ROWS,
        )

    def test_rejects_type_that_cannot_round_trip_through_string(
        self, spark, table, keys
    ):
        with pytest.raises(SchemaMismatchError, match="`photo`"):
            ProtectedTable(table, keys).create(
                create_df(spark, "photo binary"), ["photo"], "k"
            )
