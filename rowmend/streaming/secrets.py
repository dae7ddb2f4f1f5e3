"""Exactly-once streaming ingestion of secrets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowmend.functions.crypto import text_digest
from rowmend.operators.keyring import KEY_VERSION_COLUMNS
from rowmend.operators.secrets import (
    SECRET_VERSION_COLUMNS,
    decrypt_versions,
    encrypt_requests,
)
from rowmend.plans.secrets.store import SecretStore, create_working_store
from rowmend.plans.workspace import Workspace
from rowmend.streaming.inbox import Inbox

REQUEST_SCHEMA = "request_id bigint, secret_id string, key_id string, secret_text string, requested_at timestamp"
ENCRYPTED_REQUEST_SCHEMA = (
    "request_id bigint, secret_id string, key_id string, requested_at timestamp, "
    "key_version bigint, payload string, refusal string"
)


def build_secret_store_writer(
    requests: DataFrame, store: SecretStore, keys: DataFrame | None = None
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch's new requests to ``store``.

    The stream is stateless: the store deduplicates requests, so neither a redelivery nor a restart
    adds a version twice, and no plaintext is written to a checkpoint.

    Omit ``keys`` if producers call `encrypt_requests`, which keeps plaintext out of the source. Each
    encrypted request records its key version, so any later process can resume from it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add_sealed(batch_df if keys is None else encrypt_requests(batch_df, keys))

    return requests.writeStream.foreachBatch(process_batch)


def stream_store_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending requests into the store, and return the new versions with a digest of each plaintext.

    Each secret is encrypted with its own key before it is written to the inbox.
    """
    workspace = Workspace(spark, data_dir)
    store = create_working_store(workspace)
    keys = workspace.read("crypto_keys")
    inbox = Inbox(spark, f"{workspace.folder}/inbox", ENCRYPTED_REQUEST_SCHEMA)
    inbox.backfill(
        encrypt_requests(workspace.read("secret_requests"), keys),
        "request_id",
        build_secret_store_writer(inbox.stream(), store),
    )
    return decrypt_versions(store.added_versions(), keys).select(
        "request_id",
        *SECRET_VERSION_COLUMNS,
        *KEY_VERSION_COLUMNS,
        text_digest(F.col("secret_text")).alias("text_sha256"),
    )
