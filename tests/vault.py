"""Test oracle that decrypts payloads one at a time with the JDK cipher, sharing no code with the library."""

import base64
import hashlib
import re

from py4j.protocol import Py4JJavaError

from tests.support import database


def digest(text):
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


class Vault:
    def __init__(self, spark, data_dir):
        crypto = spark._jvm.javax.crypto
        self._cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
        self._decrypt_mode = crypto.Cipher.DECRYPT_MODE
        self._key_spec = crypto.spec.SecretKeySpec
        self._nonce_spec = crypto.spec.GCMParameterSpec
        db = database(data_dir)

        def fetch_distinct_rows(table, order_by):
            return (
                db.sql(f"SELECT DISTINCT * FROM {table} ORDER BY {order_by}")
                .to_arrow_table()
                .to_pylist()
            )

        valid_keys = [
            key
            for key in fetch_distinct_rows("crypto_keys", "key_version")
            if len(key["key_bytes"] or b"") == 32
        ]
        self.keys = {
            (key["key_id"], key["key_version"]): key["key_bytes"] for key in valid_keys
        }
        self.current = {key["key_id"]: key["key_version"] for key in valid_keys}
        self.versions = fetch_distinct_rows("secret_versions", "version_no")
        for version in self.versions:
            status, plaintext = self.open(
                version["payload"], version["key_id"], version["key_version"]
            )
            version.update(status=status, text=plaintext)
        self.latest = {version["secret_id"]: version for version in self.versions}
        self.requests = fetch_distinct_rows(
            "secret_requests", "requested_at, request_id"
        )
        self.accepted = [
            request
            for request in self.requests
            if None not in (request["secret_id"], request["secret_text"])
            and request["key_id"] in self.current
        ]

    def last_number(self, secret_id):
        return self.latest[secret_id]["version_no"] if secret_id in self.latest else 0

    def open(self, payload, key_id, key_version):
        """Decrypt a payload and return ``(status, plaintext)``. The plaintext is None unless the status is ``ok``."""
        if payload is None:
            return "no_payload", None
        payload_b64 = re.sub("[\r\n]", "", payload)
        if not re.fullmatch(
            "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", payload_b64
        ):
            return "bad_base64", None
        if (key_id, key_version) not in self.keys:
            return "no_key", None
        if len(encrypted_bytes := base64.b64decode(payload_b64)) < 28:
            return "bad_cipher", None
        key = self._key_spec(self.keys[key_id, key_version], "AES")
        self._cipher.init(
            self._decrypt_mode, key, self._nonce_spec(128, encrypted_bytes[:12])
        )
        try:
            return "ok", bytes(self._cipher.doFinal(encrypted_bytes[12:])).decode()
        except Py4JJavaError:
            return "bad_cipher", None
        except UnicodeDecodeError:
            return "bad_text", None
