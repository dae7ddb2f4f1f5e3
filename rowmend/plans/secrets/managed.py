"""A secret store backed by a key management service (KMS)."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.operators.keyring import KEY_VERSION_COLUMNS
from rowmend.operators.lookup import semi_join
from rowmend.operators.secrets import (
    SECRET_VERSION_COLUMNS,
    latest_versions,
    encrypt_requests,
)
from rowmend.plans.secrets.store import SecretStore, decrypt_latest_secrets
from rowmend.plans.table_update import append_missing
from rowmend.sources.key_service import ManagedKeys
from rowmend.sources.versioned import VersionedTable


class ManagedSecrets:
    """Stores and retrieves secrets in bulk. Keys and per-secret containers are created on first use.

    ``containers`` lists every secret with the timestamp of its first version.
    """

    def __init__(
        self, store: SecretStore, containers: VersionedTable, keys: ManagedKeys
    ):
        self.store = store
        self.containers = containers
        self.keys = keys

    def add(self, requests: DataFrame) -> None:
        """Store each request that has a secret ID, key ID and secret text. This operation is idempotent.

        Requests whose key ID the KMS rejects are recorded with the reason ``key_id_refused``.
        """
        complete_requests = requests.dropna(
            subset=["secret_id", "key_id", "secret_text"]
        )
        encrypted_requests = encrypt_requests(
            requests, self.keys.provide(complete_requests)
        )
        accepted_requests = semi_join(
            complete_requests, self.keys.table.read(), ["key_id"]
        )
        required_containers = accepted_requests.groupBy("secret_id").agg(
            F.min("requested_at").alias("created_at")
        )
        append_missing(self.containers, required_containers, ["secret_id"])
        rejection_reason = F.expr(
            "IF(refusal = 'no_key' AND key_id IS NOT NULL, 'key_id_refused', refusal)"
        )
        self.store.add_sealed(
            encrypted_requests.withColumn("refusal", rejection_reason)
        )

    def retrieve(
        self, secret_ids: DataFrame | Collection[str] | None = None
    ) -> DataFrame:
        """Decrypt each secret's latest version, optionally filtered by a list of IDs or a ``secret_id`` column.

        The KMS is only called to unwrap the keys that these versions use.
        """
        versions = self.store.versions.read()
        if isinstance(secret_ids, DataFrame):
            versions = semi_join(versions, secret_ids, ["secret_id"])
        elif secret_ids is not None:
            versions = versions.filter(
                F.col("secret_id").isin(
                    secret_ids if isinstance(secret_ids, str) else [*secret_ids]
                )
            )
        return decrypt_latest_secrets(
            versions,
            self.keys.named_by(
                latest_versions(
                    versions.select(*SECRET_VERSION_COLUMNS, *KEY_VERSION_COLUMNS)
                )
            ),
        )
