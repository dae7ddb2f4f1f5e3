"""Column-level encryption for stored tables of any schema."""

import logging
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType

from rowmend.errors import SchemaMismatchError, TableError
from rowmend.functions.names import (
    ColumnNameResolver,
    column,
    quote_identifier,
    quote_identifiers,
)
from rowmend.operators.keyring import ColumnKey, column_key
from rowmend.operators.prepare import bind_rule, prepare_update
from rowmend.operators.protection import protect, unprotect, update_protected
from rowmend.operators.rule import UpdateRule
from rowmend.operators.sizing import measured_update
from rowmend.sources.table import Snapshot
from rowmend.sources.versioned import VersionedTable, VersionSnapshot

log = logging.getLogger(__name__)

PROTECTION_METADATA_KEY = "protection"

# Values are encrypted as strings. These types round-trip losslessly regardless of the session time zone.
PROTECTABLE_TYPES = (StringType, NumericType, BooleanType, DateType)


class ProtectedTable:
    """Encrypts and decrypts columns of ``table`` using the key table ``keys``. Their plaintext is never written.

    Each table version's metadata records the protected columns, their original types and the key version.
    Readers do not need to supply these, and a rollback also restores the matching key version.
    """

    def __init__(self, table: VersionedTable, keys: DataFrame):
        self.table = table
        self.keys = keys
        self._found_keys: dict[tuple[str, int], ColumnKey] = {}

    def create(self, df: DataFrame, columns: Sequence[str], key_id: str) -> Self:
        """Create the table from plaintext ``df``, encrypting ``columns`` with the current version of the key."""
        fields = [
            df.schema[name] for name in ColumnNameResolver(df, "table").of_all(columns)
        ]
        for field in fields:
            if not isinstance(field.dataType, PROTECTABLE_TYPES):
                raise SchemaMismatchError(
                    f"column {quote_identifier(field.name)} must be text, a number, a flag or a date"
                )
        column_types = {field.name: field.dataType.simpleString() for field in fields}
        key = self._key(key_id)
        metadata = {
            "key_id": key_id,
            "key_version": key.version,
            "columns": column_types,
        }
        self.table.create(
            protect(df, list(column_types), key),
            notes={PROTECTION_METADATA_KEY: metadata},
        )
        return self

    def key_version(self) -> int:
        return _get_protection_metadata(self.table.version().notes)["key_version"]

    def read(self, **payload_aliases: str) -> DataFrame:
        """Return the decrypted rows. Only the columns used by the downstream query are decrypted.

        ``payload_aliases`` adds columns holding another column's ciphertext, e.g. ``encrypted_pay="pay"``.
        """
        return self._plain(self.table.snapshot(), payload_aliases)

    def update(
        self, updates: DataFrame, rule: UpdateRule, staging: str | None = None
    ) -> None:
        """Apply plaintext ``updates`` to any columns. Unchanged protected values keep their existing ciphertext."""

        def attempt_update(snapshot: VersionSnapshot) -> None:
            metadata = _get_protection_metadata(snapshot.version.notes)
            key = self._key(metadata["key_id"], metadata["key_version"])
            # Cast to the original column types first, so "007" is treated as 7 and values that do not fit are rejected.
            deduplicated_updates, bound_rule = prepare_update(
                self._plain(snapshot), updates, rule
            )
            protected_columns = [
                name
                for name in metadata["columns"]
                if name in (*bound_rule.keys, *bound_rule.columns)
            ]
            # Measuring the updates may write them to staging, so encrypt them first.
            encrypted_updates = protect(deduplicated_updates, protected_columns, key)
            with measured_update(
                snapshot.rows, encrypted_updates, bound_rule.for_winners(), staging
            ) as (measured_df, final_rule):
                updated_df = update_protected(
                    snapshot.rows,
                    unprotect(measured_df, protected_columns, key),
                    final_rule,
                    key,
                    protected_columns,
                )
                self.table.replace_rows(updated_df, snapshot, staging)

        self.table.retrying(attempt_update)
        log.info("update succeeded: %s", self.table.name)

    def rotate(self, staging: str | None = None) -> bool:
        """Re-encrypt the protected columns if a newer key version exists. Return whether they were re-encrypted."""

        def attempt_rotation(snapshot: VersionSnapshot) -> bool:
            metadata = _get_protection_metadata(snapshot.version.notes)
            key = self._key(metadata["key_id"])
            if key.version <= metadata["key_version"]:
                return False
            staged = self.table.stage(
                protect(self._plain(snapshot), list(metadata["columns"]), key),
                snapshot,
                staging,
            )
            self.table.publish(
                staged,
                snapshot,
                {PROTECTION_METADATA_KEY: metadata | {"key_version": key.version}},
            )
            log.info(
                "%s is now under version %d of key %s",
                self.table.name,
                key.version,
                metadata["key_id"],
            )
            return True

        return self.table.retrying(attempt_rotation)

    def _plain(
        self, snapshot: VersionSnapshot, payload_aliases: dict[str, str] | None = None
    ) -> DataFrame:
        metadata = _get_protection_metadata(snapshot.version.notes)
        encrypted_df = snapshot.rows.select(
            "*",
            *[
                column(name).alias(alias)
                for alias, name in (payload_aliases or {}).items()
            ],
        )
        decrypted_df = unprotect(
            encrypted_df,
            list(metadata["columns"]),
            self._key(metadata["key_id"], metadata["key_version"]),
        )
        return decrypted_df.withColumns(
            {
                name: column(name).cast(data_type)
                for name, data_type in metadata["columns"].items()
            }
        )

    def _key(self, key_id: str, version: int | None = None) -> ColumnKey:
        key = self._found_keys.get((key_id, version)) or column_key(
            self.keys, key_id, version
        )
        return self._found_keys.setdefault((key_id, key.version), key)


def require_unprotected_columns(
    snapshot: Snapshot, updates: DataFrame, rule: UpdateRule
) -> None:
    """Raise if a plaintext update would write to a protected column or use one as a join key."""
    if metadata := _get_snapshot_protection(snapshot):
        bound_rule = bind_rule(snapshot.rows, updates, rule)
        if protected_columns := [
            name
            for name in metadata["columns"]
            if name in (*bound_rule.keys, *bound_rule.columns)
        ]:
            raise TableError(
                f"column {', '.join(quote_identifiers(protected_columns))} is encrypted; update it through ProtectedTable"
            )


def require_same_key_version(
    snapshots: Sequence[Snapshot], columns: Sequence[str]
) -> None:
    """Raise if any of ``columns`` is protected and the snapshots differ in key version or other protection metadata."""
    snapshot_metadata = [_get_snapshot_protection(snapshot) for snapshot in snapshots]
    protected_columns = [
        name
        for name in columns
        if any(name in metadata.get("columns", ()) for metadata in snapshot_metadata)
    ]
    if protected_columns and any(
        metadata != snapshot_metadata[0] for metadata in snapshot_metadata
    ):
        raise TableError(
            f"column {', '.join(quote_identifiers(protected_columns))} is encrypted under another key version in that state"
        )


def _get_snapshot_protection(snapshot: Snapshot) -> dict:
    return (
        snapshot.version.notes.get(PROTECTION_METADATA_KEY, {})
        if isinstance(snapshot, VersionSnapshot)
        else {}
    )


def _get_protection_metadata(version_metadata: dict) -> dict:
    if PROTECTION_METADATA_KEY not in version_metadata:
        raise TableError("the table was not created with protected columns")
    return version_metadata[PROTECTION_METADATA_KEY]
