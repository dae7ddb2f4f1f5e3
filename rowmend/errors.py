"""Exceptions raised when an update is rejected. The table is left unchanged in every case."""

from collections.abc import Mapping


class UpdateError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SchemaMismatchError(UpdateError):
    """A column is missing, unknown, or does not match its declaration."""


class DuplicateKeyError(UpdateError):
    """An update that requires unique keys contains a duplicate key."""

    def __init__(self, key: Mapping[str, object], rows: int):
        super().__init__(f"update key {dict(key)} occurs in {rows} rows")
        self.key = dict(key)
        self.rows = rows


class CheckFailedError(UpdateError):
    """Staged data failed validation and was not published."""

    def __init__(self, violations: Mapping[str, int]):
        failed_checks = {check: count for check, count in violations.items() if count}
        super().__init__(f"checks failed: {failed_checks}")
        self.violations = dict(violations)


class ConcurrentUpdateError(UpdateError):
    """The table was modified between a job's read and its attempt to publish."""


class TableError(UpdateError):
    """A table or table version is missing or does not support the requested operation."""


class MissingKeyError(UpdateError):
    """An encryption key has no usable version."""
