"""Envelope encryption backed by a key management service (KMS).

Sending every secret to the KMS would cost one call per row. Instead, Spark encrypts with *data
keys*, and the KMS only wraps and unwraps those: one call per key version, made from tasks. Data
keys are stored wrapped, so revoking KMS access makes the whole store unreadable.
"""

import os
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.crypto import KEY_BYTES
from rowmend.operators.duplicates import latest_per_key
from rowmend.operators.keyring import KEY_VERSION_COLUMNS, ROTATION_SECONDS
from rowmend.operators.lookup import semi_join
from rowmend.sources.versioned import VersionedTable

_KEY_METADATA_SCHEMA = "key_id string, key_version bigint, created_at timestamp"


class KeyService(Protocol):
    """KMS client interface. Every call must be safe to repeat, because Spark may retry tasks."""

    def accepts(self, key_id: str) -> bool:
        """Return whether ``key_id`` is valid. Invalid IDs are never sent, so one bad request cannot fail a job."""

    def ensure_key(self, key_id: str, rotation_period: timedelta) -> None:
        """Create the key with the given rotation period if it does not exist."""

    def wrap(self, key_id: str, data_key: bytes) -> bytes: ...

    def unwrap(self, key_id: str, wrapped_key: bytes) -> bytes: ...


class ManagedKeys:
    """A table of wrapped data keys. ``client_factory`` is sent to the tasks, each of which creates its own client."""

    def __init__(self, table: VersionedTable, client_factory: Callable[[], KeyService]):
        self.table = table.ensure(f"{_KEY_METADATA_SCHEMA}, wrapped_key binary")
        self.connect = client_factory

    def provide(
        self, requested_df: DataFrame, now: datetime | None = None
    ) -> DataFrame:
        """Return the current unwrapped data key for each ``key_id`` in ``requested_df`` that the KMS accepts.

        A new data key is generated first if none exists or the latest is older than the rotation period.
        """
        key_ids_df = requested_df.select("key_id").dropna().distinct()
        self.table.retrying(
            lambda snapshot: self.table.append(
                self._due_keys(key_ids_df, snapshot.rows, now), snapshot
            )
        )
        latest_df = latest_per_key(self.table.read(), ["key_id"], ["key_version"])
        return self._unwrapped(semi_join(latest_df, key_ids_df, ["key_id"]))

    def named_by(self, versions_df: DataFrame) -> DataFrame:
        """Return the unwrapped data keys referenced by ``versions_df``. No other keys are sent to the KMS."""
        return self._unwrapped(
            semi_join(self.table.read(), versions_df, KEY_VERSION_COLUMNS)
        )

    def _due_keys(
        self, key_ids_df: DataFrame, stored_df: DataFrame, now: datetime | None
    ) -> DataFrame:
        connect = self.connect
        rotation_period = timedelta(seconds=ROTATION_SECONDS)
        now = now or datetime.now(UTC)

        def generate_wrapped_keys(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            service = connect()
            for batch in batches:
                valid_keys = batch.loc[list(map(service.accepts, batch.key_id))]
                for key_id in valid_keys.key_id:
                    service.ensure_key(key_id, rotation_period)
                if wrapped_keys := [
                    service.wrap(key_id, os.urandom(KEY_BYTES))
                    for key_id in valid_keys.key_id
                ]:
                    yield valid_keys.assign(wrapped_key=wrapped_keys)

        latest_df = stored_df.groupBy("key_id").agg(
            F.max("key_version").alias("last"), F.max("created_at").alias("at")
        )
        return (
            key_ids_df.join(latest_df, "key_id", "left")
            .where(F.isnull("at") | (F.col("at") < now - rotation_period))
            .select(
                "key_id",
                F.expr("coalesce(last, 0) + 1 AS key_version"),
                F.lit(now).alias("created_at"),
            )
            .mapInPandas(generate_wrapped_keys, stored_df.schema)
        )

    def _unwrapped(self, stored_df: DataFrame) -> DataFrame:
        """Unwrap data keys into the key table schema. Plaintext keys exist only while a job runs."""
        connect = self.connect

        def unwrap_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            service = connect()
            for batch in batches:
                wrapped_keys = batch.pop("wrapped_key")
                yield batch.assign(
                    key_bytes=list(map(service.unwrap, batch.key_id, wrapped_keys))
                )

        return stored_df.mapInPandas(
            unwrap_keys, f"{_KEY_METADATA_SCHEMA}, key_bytes binary"
        )


class CloudKeyService:
    """Google Cloud KMS client for one key ring, given by its full resource path. Requires ``google-cloud-kms``."""

    def __init__(self, key_ring: str):
        try:
            from google.api_core.exceptions import AlreadyExists
            from google.cloud.kms import KeyManagementServiceClient
        except ImportError as error:
            raise ImportError(
                "CloudKeyService needs the package google-cloud-kms on every executor"
            ) from error
        self._client = KeyManagementServiceClient()
        self._already_exists = AlreadyExists
        self._key_ring = key_ring

    def accepts(self, key_id: str) -> bool:
        """Return whether ``key_id`` is valid as part of a KMS resource name."""
        return bool(re.fullmatch("[A-Za-z0-9_-]{1,63}", key_id))

    def ensure_key(self, key_id: str, rotation_period: timedelta) -> None:
        key_config = {
            "purpose": "ENCRYPT_DECRYPT",
            "rotation_period": rotation_period,
            "next_rotation_time": datetime.now(UTC) + rotation_period,
        }
        with suppress(self._already_exists):
            self._client.create_crypto_key(
                parent=self._key_ring, crypto_key_id=key_id, crypto_key=key_config
            )

    def wrap(self, key_id: str, data_key: bytes) -> bytes:
        return self._client.encrypt(
            name=self._name(key_id), plaintext=data_key
        ).ciphertext

    def unwrap(self, key_id: str, wrapped_key: bytes) -> bytes:
        return self._client.decrypt(
            name=self._name(key_id), ciphertext=wrapped_key
        ).plaintext

    def _name(self, key_id: str) -> str:
        return f"{self._key_ring}/cryptoKeys/{key_id}"
