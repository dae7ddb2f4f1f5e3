"""Column-level AES-256-GCM encryption.

A *payload* is a single line of padded base64 containing a 12-byte nonce, the ciphertext and a 16-byte tag.
Keys are always passed as columns read from a table, because a literal would leak into
the query plan and event logs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.functions.text import to_base64, utf8_bytes

KEY_BYTES = 32
NONCE_BYTES = 12
TAG_BYTES = 16


def encrypt_text(text: Column, key: Column) -> Column:
    """Encrypt ``text`` into a payload, using a fresh nonce each time. Nulls are preserved."""
    return to_base64(F.aes_encrypt(utf8_bytes(text), key, F.lit("GCM")))


def decrypt_text(payload: Column, key: Column) -> Column:
    """Decrypt ``payload`` to a string. Nulls are preserved; a wrong key or tampered payload fails the job."""
    return F.aes_decrypt(F.unbase64(payload), key, F.lit("GCM")).cast("string")


def try_decrypt(payload_bytes: Column, key: Column) -> Column:
    """Decrypt a base64-decoded payload to bytes, or return null if it is too short or fails authentication."""
    return F.when(
        F.octet_length(payload_bytes) >= NONCE_BYTES + TAG_BYTES,
        F.try_aes_decrypt(payload_bytes, key, F.lit("GCM")),
    )


def text_digest(text: Column) -> Column:
    """Return the lowercase hex SHA-256 of the UTF-8 bytes, for comparing strings without exposing them."""
    return F.sha2(utf8_bytes(text), 256)
