"""Store and retrieve secrets, and maintain the secret store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.crypto import text_digest
from rowmend.operators import secrets
from rowmend.operators.keyring import KEY_VERSION_COLUMNS
from rowmend.operators.secrets import SECRET_VERSION_COLUMNS
from rowmend.plans.table_update import append_missing
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage
from rowmend.sources.versioned import VersionedTable, VersionSnapshot


class SecretStore:
    """Manages a table of encrypted secret versions and a table of rejected requests.

    Each added version records its ``request_id``, which is null for pre-existing rows. The store
    uses this column to track processed requests, so a request is never stored twice.
    """

    def __init__(
        self,
        versions: VersionedTable,
        rejected_table: VersionedTable,
        staging: str | None = None,
    ):
        self.versions = versions.ensure(secrets.STORE_SCHEMA)
        self.refused = rejected_table
        self.staging = staging

    def add(self, requests: DataFrame, keys: DataFrame) -> None:
        """Append each new, valid request as the next version of its secret, and record rejected requests.

        Plaintext is encrypted before any grouping or write. If another job appends concurrently,
        version numbers are reassigned to follow that job's versions, so they stay unique.
        """
        self.add_sealed(secrets.encrypt_requests(requests, keys))

    def add_sealed(self, requests: DataFrame) -> None:
        """Like `add`, but for requests already encrypted by `encrypt_requests`. No key is needed."""
        with stage(
            requests.dropDuplicates(["request_id"]), self.staging
        ) as staged_requests:
            rejected_requests = staged_requests.filter("refusal IS NOT NULL").drop(
                "key_version", "payload"
            )
            append_missing(
                self.refused, rejected_requests, ["request_id"], self.staging
            )
            self.versions.retrying(
                lambda snapshot: self._append(
                    staged_requests.filter("refusal IS NULL"), snapshot
                )
            )

    def added_versions(self) -> DataFrame:
        """Return the secret versions written through `add`."""
        versions = self.versions.read()
        if "request_id" not in versions.columns:
            versions = versions.withColumn("request_id", F.lit(None).cast("bigint"))
        return versions.filter("request_id IS NOT NULL")

    def _append(self, accepted_requests: DataFrame, snapshot: VersionSnapshot) -> None:
        if "request_id" in snapshot.rows.columns:
            accepted_requests = accepted_requests.join(
                snapshot.rows, "request_id", "left_anti"
            )
        self.versions.append(
            secrets.assign_version_numbers(accepted_requests, snapshot.rows),
            snapshot,
            self.staging,
        )


def create_working_store(workspace: Workspace) -> SecretStore:
    """Create a store from a working copy of the input's secret versions, leaving the input unchanged."""
    return SecretStore(
        workspace.working_copy("secret_versions"),
        workspace.table("refused_requests"),
        workspace.staging,
    )


def decrypt_latest_secrets(versions: DataFrame, keys: DataFrame) -> DataFrame:
    """Decrypt each secret's latest version, with no fallback to an older version if it is not ``readable``."""
    latest = secrets.latest_versions(
        versions.select(*SECRET_VERSION_COLUMNS, *KEY_VERSION_COLUMNS, "payload")
    )
    return secrets.decrypt_versions(latest, keys).selectExpr(
        *SECRET_VERSION_COLUMNS, "status = 'ok' AS readable", "secret_text"
    )


def store_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the pending requests, append them to the store, and return the new versions."""
    workspace = Workspace(spark, data_dir)
    store = create_working_store(workspace)
    store.add(workspace.read("secret_requests"), workspace.read("crypto_keys"))
    return store.added_versions().select(
        "request_id",
        *SECRET_VERSION_COLUMNS,
        *KEY_VERSION_COLUMNS,
        "payload",
        F.length("payload").alias("payload_length"),
    )


def retrieve_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the latest version of every secret. Corrupt versions are marked unreadable and do not fail the job."""
    workspace = Workspace(spark, data_dir)
    return decrypt_latest_secrets(
        workspace.read("secret_versions"), workspace.read("crypto_keys")
    )


def retrieve_named_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt only the requested secrets, using the key each request specifies, and report why any lookup failed."""
    workspace = Workspace(spark, data_dir)
    return secrets.decrypt_requested_secrets(
        workspace.read("secret_versions"),
        workspace.read("crypto_keys"),
        workspace.read("secret_requests"),
    )


def latest_secret_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each secret's latest version, still encrypted, and its version count. No key is needed."""
    versions = Workspace(spark, data_dir).read("secret_versions")
    # Count in a separate aggregation so that only the latest payloads are shuffled.
    version_counts = versions.groupBy("secret_id").agg(
        F.count_distinct("version_no").alias("versions")
    )
    return secrets.latest_versions(versions).join(version_counts, "secret_id")


def audit_secret_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to decrypt every stored version and report its plaintext length or failure reason."""
    workspace = Workspace(spark, data_dir)
    decrypted_df = secrets.decrypt_versions(
        workspace.read("secret_versions"), workspace.read("crypto_keys")
    )
    return decrypted_df.select(
        *SECRET_VERSION_COLUMNS,
        "status",
        F.octet_length("secret_text").alias("text_bytes"),
    ).distinct()


def reencrypt_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt all secret versions with the current key versions, overwrite the store, and verify the result.

    Each version's ``outcome`` is ``reencrypted``, ``current`` or ``unreadable``. ``text_sha256`` is computed
    by decrypting the rewritten store, to confirm that no data was lost before old keys are destroyed.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.working_copy("secret_versions")
    keys = workspace.read("crypto_keys")
    old_key_versions = (
        store.read()
        .groupBy(*SECRET_VERSION_COLUMNS)
        .agg(F.max("key_version").alias("old_key_version"))
    )
    store.overwrite(lambda df: secrets.reencrypt(df, keys), workspace.staging)
    outcome = (
        F.when(F.col("status") != "ok", "unreadable")
        .when(F.col("key_version") == F.col("old_key_version"), "current")
        .otherwise("reencrypted")
    )
    return secrets.decrypt_versions(
        store.read().join(old_key_versions, list(SECRET_VERSION_COLUMNS)), keys
    ).select(
        *SECRET_VERSION_COLUMNS,
        *KEY_VERSION_COLUMNS,
        outcome.alias("outcome"),
        "payload",
        text_digest(F.col("secret_text")).alias("text_sha256"),
    )


def secrets_due_for_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each secret's latest version is encrypted with a key version older than the rotation period."""
    workspace = Workspace(spark, data_dir)
    return secrets.rotation_status(
        workspace.read("secret_versions"), workspace.read("crypto_keys")
    )


def key_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored secrets encrypted with each key version, to find key versions the store no longer needs."""
    workspace = Workspace(spark, data_dir)
    return secrets.key_usage(
        workspace.read("secret_versions"), workspace.read("crypto_keys")
    )


def find_reused_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of secrets that currently share the same plaintext despite having different ciphertexts."""
    workspace = Workspace(spark, data_dir)
    return secrets.reused_secrets(
        workspace.read("secret_versions"), workspace.read("crypto_keys")
    )
