"""Operators for keyring tables, with columns ``key_id``, ``key_version``, ``key_bytes`` and ``created_at``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.errors import MissingKeyError
from rowmend.functions.crypto import KEY_BYTES
from rowmend.operators.duplicates import latest_per_key

KEY_VERSION_COLUMNS = ("key_id", "key_version")

ROTATION_SECONDS = 2_592_000
"""Key rotation period (30 days)."""


def usable_versions(keyring: DataFrame) -> DataFrame:
    """Return the key versions whose key material is present and has the expected length."""
    return keyring.filter(F.octet_length("key_bytes") == KEY_BYTES).select(
        *KEY_VERSION_COLUMNS, "key_bytes"
    )


def current_versions(keyring: DataFrame) -> DataFrame:
    """Return the highest usable version of each key, which is used to encrypt new values."""
    return latest_per_key(usable_versions(keyring), ["key_id"], ["key_version"])


@dataclass(frozen=True)
class ColumnKey:
    """A key version for use in expressions. ``material`` is a subquery, keeping key bytes out of query plans."""

    version: int
    material: Column


def column_key(
    keyring: DataFrame, key_id: str, version: int | None = None
) -> ColumnKey:
    """Return a usable version of the given key, defaulting to the current version."""
    versions = usable_versions(keyring).filter(F.col("key_id") == key_id)
    if version is not None:
        versions = versions.filter(F.col("key_version") == version)
    version_row = versions.select("key_version").orderBy(F.desc("key_version")).first()
    if version_row is None:
        raise MissingKeyError(
            f"key {key_id!r} has no usable version"
            + ("" if version is None else f" {version}")
        )
    selected_version = versions.filter(F.col("key_version") == version_row.key_version)
    return ColumnKey(
        version_row.key_version, selected_version.select("key_bytes").scalar()
    )
