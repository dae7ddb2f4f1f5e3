"""Tests for the secret store backed by a key management service (KMS), using fake services, keys and secrets."""

import sys
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from rowmend import VersionedTable
from rowmend.plans.secrets.managed import ManagedSecrets
from rowmend.plans.secrets.store import SecretStore
from rowmend.sources.key_service import CloudKeyService, ManagedKeys
from rowmend.streaming.secrets import REQUEST_SCHEMA
from tests.support import at, create_df, collect_sorted_rows


@pytest.fixture
def managed_keys(spark, tmp_path):
    """Return keys backed by a fake KMS that wraps by reversing bytes and records create and unwrap calls in files."""
    base_dir = str(tmp_path)

    class FakeKeyService:
        def accepts(self, key_id):
            return key_id.isalpha()

        def ensure_key(self, key_id, rotation):
            Path(base_dir, f"{key_id}.created").write_text(str(rotation.days))

        def wrap(self, key_id, data_key):
            return key_id.encode() + data_key[::-1]

        def unwrap(self, key_id, wrapped_key):
            Path(base_dir, f"{key_id}.unwrapped").touch()
            return wrapped_key.removeprefix(key_id.encode())[::-1]

    return ManagedKeys(VersionedTable(spark, f"{base_dir}/keys"), FakeKeyService)


@pytest.fixture
def secrets(spark, tmp_path, managed_keys):
    versions, rejected, containers = [
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("v", "r", "c")
    ]
    return ManagedSecrets(SecretStore(versions, rejected), containers, managed_keys)


def test_keys_and_containers_are_created_on_first_use(spark, tmp_path, secrets):
    requests = [
        (1, "s", "a", "old", at(1)),
        (2, "s", "b", "new é", at(2)),
        (3, "t", "a", "", at(3)),
    ]
    for _ in range(2):
        secrets.add(
            create_df(
                spark,
                REQUEST_SCHEMA,
                *requests,
                (4, "u", None, "x", at(1)),
                (5, "u", "c", None, at(1)),
            )
        )
    assert collect_sorted_rows(secrets.retrieve()) == [
        ("s", 2, True, "new é"),
        ("t", 1, True, ""),
    ]
    assert collect_sorted_rows(secrets.containers.read().select("secret_id")) == [
        ("s",),
        ("t",),
    ]
    assert collect_sorted_rows(secrets.store.refused.read().select("request_id")) == [
        (4,),
        (5,),
    ]
    assert {path.stem: path.read_text() for path in tmp_path.glob("*.created")} == {
        "a": "30",
        "b": "30",
    }


def test_key_id_validation_is_delegated_to_service(spark, secrets):
    requests = [
        (1, "s", "é" * 70, "kept", at(1)),
        (2, "t", "../b", "lost", at(1)),
        (3, "u", None, "lost", at(1)),
    ]
    secrets.add(create_df(spark, REQUEST_SCHEMA, *requests))
    assert collect_sorted_rows(secrets.retrieve()) == [("s", 1, True, "kept")]
    rejected_df = secrets.store.refused.read().select("request_id", "refusal")
    assert collect_sorted_rows(rejected_df) == [(2, "key_id_refused"), (3, "no_key")]


def test_retrieving_one_secret_unwraps_one_key(spark, tmp_path, secrets):
    secrets.add(
        create_df(
            spark,
            REQUEST_SCHEMA,
            (1, "s", "a", "one", at(1)),
            (2, "t", "b", "two", at(1)),
        )
    )
    unwrap_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*.unwrapped")
    }
    for secret_ids in (
        ["t"],
        create_df(spark, "secret_id string", ["t"], ["t"], ["absent"]),
    ):
        assert collect_sorted_rows(secrets.retrieve(secret_ids)) == [
            ("t", 1, True, "two")
        ]
    assert [
        path.stem
        for path, old_mtime in unwrap_mtimes.items()
        if path.stat().st_mtime_ns > old_mtime
    ] == ["b"]


def test_data_key_rotates_after_thirty_days_and_is_never_stored_in_plaintext(
    spark, managed_keys
):
    key_ids_df = create_df(spark, "key_id string", ["a"], ["a"], [None], [""], ["../b"])
    for age in (timedelta(0), timedelta(days=30), timedelta(days=30, seconds=1)):
        current_keys_df = managed_keys.provide(key_ids_df, now=at(1) + age)
    keys = (
        managed_keys.named_by(managed_keys.table.read())
        .orderBy("key_version")
        .collect()
    )
    assert current_keys_df.collect() == keys[1:]
    assert [(key.key_version, len(key.key_bytes)) for key in keys] == [(1, 32), (2, 32)]
    assert keys[0].key_bytes != keys[1].key_bytes
    assert "key_bytes" not in managed_keys.table.read().columns


def test_unwraps_only_requested_keys(spark, tmp_path, managed_keys):
    managed_keys.provide(create_df(spark, "key_id string", ["a"], ["b"], ["c"]))
    managed_keys.provide(create_df(spark, "key_id string", ["a"])).collect()
    managed_keys.named_by(
        create_df(spark, "key_id string, key_version bigint", ("b", 1), ("c", 9))
    ).collect()
    assert {path.stem for path in tmp_path.glob("*.unwrapped")} == {"a", "b"}


def test_cloud_service_suppresses_only_already_exists_errors(monkeypatch):
    client = Mock()
    monkeypatch.setitem(
        sys.modules,
        "google.api_core.exceptions",
        SimpleNamespace(AlreadyExists=FileExistsError),
    )
    monkeypatch.setitem(
        sys.modules,
        "google.cloud.kms",
        SimpleNamespace(KeyManagementServiceClient=lambda: client),
    )
    service = CloudKeyService("ring")
    assert [service.accepts(key_id) for key_id in ("a-1", "../b", "a" * 64)] == [
        True,
        False,
        False,
    ]
    client.create_crypto_key.side_effect = [FileExistsError, PermissionError]
    service.ensure_key("a", timedelta(days=30))
    with pytest.raises(PermissionError):
        service.ensure_key("a", timedelta(days=30))
    assert service.wrap("a", b"key") is client.encrypt.return_value.ciphertext
    client.encrypt.assert_called_once_with(name="ring/cryptoKeys/a", plaintext=b"key")
    assert service.unwrap("a", b"wrapped") is client.decrypt.return_value.plaintext
