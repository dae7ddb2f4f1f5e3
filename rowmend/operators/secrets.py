"""Operators for an encrypted, versioned secret store.

The store follows `STORE_SCHEMA`. The highest ``version_no`` is the latest, and rows with the same secret
id and version number are duplicates. Corrupt versions are reported and never fail the job.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.crypto import encrypt_text, text_digest, try_decrypt
from rowmend.functions.dates import micros_between, micros_to_days
from rowmend.functions.text import from_base64, decode_utf8
from rowmend.operators.duplicates import latest_per_key, drop_null_keys
from rowmend.operators.evaluation import with_pushdown_barrier
from rowmend.operators.keyring import (
    KEY_VERSION_COLUMNS,
    ROTATION_SECONDS,
    current_versions,
    usable_versions,
)
from rowmend.operators.lookup import look_up
from rowmend.operators.ordered import (
    MIN_ROWS_PER_SLICE,
    split_hot_keys,
    with_running_total,
)

SECRET_VERSION_COLUMNS = ("secret_id", "version_no")
STORE_SCHEMA = "secret_id string, version_no bigint, key_id string, key_version bigint, payload string, created_at timestamp"


def latest_versions(store: DataFrame) -> DataFrame:
    """Return the full row for the latest version of each secret, without decrypting it."""
    return latest_per_key(store, ["secret_id"], ["version_no"])


def decrypt_versions(versions: DataFrame, keyring: DataFrame) -> DataFrame:
    """Decrypt each secret version with the key version it references, adding ``secret_text`` and ``status``.

    The status is ``ok`` or identifies the first failed step: ``no_payload``, ``bad_base64``,
    ``no_key``, ``bad_cipher`` or ``bad_text``. ``secret_text`` is null unless the status is ``ok``.
    """
    df = look_up(versions, usable_versions(keyring), KEY_VERSION_COLUMNS, "_key")
    df = with_pushdown_barrier(df, _sealed=from_base64(F.col("payload")))
    df = with_pushdown_barrier(
        df, _plain=try_decrypt(F.col("_sealed"), F.col("_key.key_bytes"))
    )
    status = (
        F.when(F.isnull("payload"), "no_payload")
        .when(F.isnull("_sealed"), "bad_base64")
        .when(F.isnull("_key.key_bytes"), "no_key")
        .when(F.isnull("_plain"), "bad_cipher")
        .when(F.isnull("secret_text"), "bad_text")
        .otherwise("ok")
    )
    return (
        df.withColumn("secret_text", decode_utf8(F.col("_plain")))
        .withColumn("status", status)
        .drop("_key", "_sealed", "_plain")
    )


def decrypt_requested_secrets(
    store: DataFrame, keyring: DataFrame, requests: DataFrame
) -> DataFrame:
    """Decrypt the secret for each distinct ``secret_id`` and ``key_id`` pair in ``requests``.

    Returns each pair with ``version_no``, ``status`` and ``secret_text``; pairs containing a null are dropped.
    Only the latest version is decrypted, and only if it uses the requested key. The status is ``not_found``,
    ``wrong_key``, ``unreadable`` or ``ok``. ``secret_text`` is null unless the status is ``ok``.
    """
    distinct_requests = requests.select("secret_id", "key_id").dropna().distinct()
    latest = latest_versions(
        store.select(*SECRET_VERSION_COLUMNS, *KEY_VERSION_COLUMNS, "payload")
    )
    joined = look_up(distinct_requests, latest, ["secret_id"], "_latest").selectExpr(
        "secret_id",
        "key_id",
        "_latest.version_no",
        "_latest.key_version",
        "key_id <=> _latest.key_id AS _is_named_key",
        "IF(key_id = _latest.key_id, _latest.payload, NULL) AS payload",
    )
    status = (
        F.when(F.isnull("version_no"), "not_found")
        .when(~F.col("_is_named_key"), "wrong_key")
        .when(F.col("status") == "ok", "ok")
        .otherwise("unreadable")
    )
    return decrypt_versions(joined, keyring).select(
        "secret_id", "key_id", "version_no", status.alias("status"), "secret_text"
    )


def encrypt_requests(requests: DataFrame, keyring: DataFrame) -> DataFrame:
    """Encrypt each request's ``secret_text`` with the current version of its key, and drop the plaintext.

    Adds ``key_version``, ``payload`` and ``refusal``. ``refusal`` is the rejection reason (``no_secret_id``,
    ``no_text`` or ``no_key``), or null for an accepted request. Only accepted requests have a payload.
    """
    reject_reason = (
        F.when(F.isnull("secret_id"), "no_secret_id")
        .when(F.isnull("secret_text"), "no_text")
        .when(F.isnull("_key.key_version"), "no_key")
    )
    payload = F.when(
        reject_reason.isNull(),
        encrypt_text(F.col("secret_text"), F.col("_key.key_bytes")),
    )
    return (
        look_up(requests, current_versions(keyring), ["key_id"], "_key")
        .withColumns(
            {
                "key_version": F.col("_key.key_version"),
                "payload": payload,
                "refusal": reject_reason,
            }
        )
        .drop("secret_text", "_key")
    )


def assign_version_numbers(
    requests: DataFrame, store: DataFrame, min_rows_per_slice: int = MIN_ROWS_PER_SLICE
) -> DataFrame:
    """Convert accepted requests, already encrypted and deduplicated, into store rows that keep ``request_id``.

    Numbering continues from each secret's highest stored version, ordered by ``requested_at`` and ``request_id``.
    """
    slices = split_hot_keys(
        requests,
        ["secret_id"],
        ["requested_at", "request_id"],
        None,
        min_rows_per_slice,
    )
    ranked = with_running_total(slices, ["secret_id"], F.lit(1), "_rank")
    max_versions = store.groupBy("secret_id").agg(
        F.max("version_no").alias("version_no")
    )
    return look_up(ranked, max_versions, ["secret_id"], "_stored").selectExpr(
        "secret_id",
        "coalesce(_stored.version_no, 0) + _rank AS version_no",
        *KEY_VERSION_COLUMNS,
        "payload",
        "requested_at AS created_at",
        "request_id",
    )


def reencrypt(store: DataFrame, keyring: DataFrame) -> DataFrame:
    """Re-encrypt readable secret versions that are not on their key's current version, leaving the rest unchanged.

    The store is deduplicated first, since fresh nonces would otherwise give duplicates different payloads.
    """
    decrypted = decrypt_versions(
        store.dropDuplicates(list(SECRET_VERSION_COLUMNS)), keyring
    )
    is_stale = (F.col("status") == "ok") & (
        F.col("key_version") != F.col("_current.key_version")
    )
    new_values = {
        "key_version": F.col("_current.key_version"),
        "payload": encrypt_text(F.col("secret_text"), F.col("_current.key_bytes")),
    }
    return (
        look_up(decrypted, current_versions(keyring), ["key_id"], "_current")
        .withColumns(
            {
                name: F.when(is_stale, value).otherwise(F.col(name))
                for name, value in new_values.items()
            }
        )
        .select(store.columns)
    )


def rotation_status(
    store: DataFrame, keyring: DataFrame, period_seconds: int = ROTATION_SECONDS
) -> DataFrame:
    """Report the age and rotation status of the key version used by each secret's latest version.

    The status is ``due``, ``fresh`` or ``no_key``. Ages are measured as of the store's last write,
    so the report is deterministic for a given store.
    """
    as_of = store.agg(F.max("created_at")).scalar()
    latest = latest_versions(
        store.select(*SECRET_VERSION_COLUMNS, *KEY_VERSION_COLUMNS)
    )
    age = F.col("_age")
    status = (
        F.when(age.isNull(), "no_key")
        .when(age > period_seconds * 1_000_000, "due")
        .otherwise("fresh")
    )
    return (
        look_up(
            latest,
            keyring.select(*KEY_VERSION_COLUMNS, "created_at"),
            KEY_VERSION_COLUMNS,
            "_key",
        )
        .withColumn("_age", micros_between(F.col("_key.created_at"), as_of))
        .select(
            *latest.columns,
            micros_to_days(age).alias("key_age_days"),
            status.alias("status"),
        )
    )


def key_usage(store: DataFrame, keyring: DataFrame) -> DataFrame:
    """Count the ``stored_versions`` and ``latest_versions`` for each key version in the keyring or the store.

    A usable key version has the ``status`` ``current``, ``in_use`` or ``unused``; only unused ones are safe
    to destroy. An unusable or missing key version is ``lost`` if secrets reference it, and ``retired`` otherwise.
    """
    versions = store.select(*SECRET_VERSION_COLUMNS, *KEY_VERSION_COLUMNS)
    dfs_by_role = {
        "stored": versions.distinct(),
        "latest": latest_versions(versions),
        "listed": keyring,
        "usable": usable_versions(keyring),
        "current": current_versions(keyring),
    }
    labelled = [
        df.select(*KEY_VERSION_COLUMNS, F.lit(role).alias("role"))
        for role, df in dfs_by_role.items()
    ]
    is_usable = F.col("usable") > 0
    is_referenced = F.col("stored") > 0
    status = (
        F.when(F.col("current") > 0, "current")
        .when(is_usable & is_referenced, "in_use")
        .when(is_usable, "unused")
        .when(is_referenced, "lost")
        .otherwise("retired")
    )
    return (
        drop_null_keys(reduce(DataFrame.union, labelled), KEY_VERSION_COLUMNS)
        .groupBy(*KEY_VERSION_COLUMNS)
        .agg(*[F.count_if(F.col("role") == role).alias(role) for role in dfs_by_role])
        .withColumn("status", status)
        .selectExpr(
            *KEY_VERSION_COLUMNS,
            "stored AS stored_versions",
            "latest AS latest_versions",
            "status",
        )
    )


def reused_secrets(store: DataFrame, keyring: DataFrame) -> DataFrame:
    """Return secrets whose latest versions share the same plaintext, with ``group_id`` and ``group_size``.

    ``group_id`` is the smallest secret id in the group. Values are compared by digest, so no plaintext is shuffled.
    """
    latest = latest_versions(
        store.select(*SECRET_VERSION_COLUMNS, *KEY_VERSION_COLUMNS, "payload")
    )
    digests = (
        decrypt_versions(latest, keyring)
        .filter("status = 'ok'")
        .select(
            *SECRET_VERSION_COLUMNS, text_digest(F.col("secret_text")).alias("digest")
        )
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("secret_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        look_up(digests, groups, ["digest"], "_group")
        .filter("_group.group_id IS NOT NULL")
        .select(*SECRET_VERSION_COLUMNS, "_group.group_id", "_group.group_size")
    )
