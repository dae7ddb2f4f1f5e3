"""Column-level encryption: encrypt, decrypt and update protected columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.crypto import decrypt_text, encrypt_text
from rowmend.functions.names import ColumnNameResolver, column
from rowmend.operators.keyring import ColumnKey
from rowmend.operators.rule import UpdateRule
from rowmend.operators.update import match_updates


def protect(df: DataFrame, columns: Sequence[str], key: ColumnKey) -> DataFrame:
    """Cast ``columns`` to string and encrypt them. Nulls stay null.

    Encryption is non-deterministic, so a protected column cannot be used as a join key.
    """
    names = ColumnNameResolver(df, "table").of_all(columns)
    return df.withColumns(
        {
            name: encrypt_text(column(name).cast("string"), key.material)
            for name in names
        }
    )


def unprotect(df: DataFrame, columns: Sequence[str], key: ColumnKey) -> DataFrame:
    """Decrypt protected columns to strings. A wrong key or tampered ciphertext fails the job."""
    names = ColumnNameResolver(df, "table").of_all(columns)
    return df.withColumns(
        {name: decrypt_text(column(name), key.material) for name in names}
    )


def update_protected(
    target: DataFrame,
    updates: DataFrame,
    rule: UpdateRule,
    key: ColumnKey,
    protected: Sequence[str] | None = None,
) -> DataFrame:
    """Apply plaintext ``updates`` to a target with ``protected`` columns (by default, all that the rule updates).

    A value is re-encrypted only if its plaintext changes. Other values keep their exact ciphertext,
    so backups and change data capture see only real changes. Stored values are decrypted after the
    join, so their plaintext is never written to shuffle files.
    """
    matches = match_updates(target, updates, rule)
    names = (
        matches.rule.columns
        if protected is None
        else ColumnNameResolver(target, "target").of_all(protected)
    )
    if not set(names).isdisjoint(matches.rule.keys):
        raise ValueError(
            "a protected column cannot serve as a key, since equal values have different payloads"
        )
    payloads = {}
    for name in matches.rule.columns:
        if name in names:
            payload = column(name)
            new_value = matches.offered(name)
            is_changed = matches.takes_update(name) & ~decrypt_text(
                payload, key.material
            ).eqNullSafe(new_value)
            payloads[name] = F.when(
                is_changed, encrypt_text(new_value, key.material)
            ).otherwise(payload)
    return matches.result(payloads)
