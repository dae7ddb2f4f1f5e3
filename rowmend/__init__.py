"""Keyed updates for large Spark tables, published so that a failure never corrupts the live table."""

from rowmend.operators.checks import PublishGate
from rowmend.operators.keyring import column_key
from rowmend.operators.protection import protect, unprotect, update_protected
from rowmend.operators.rule import Mode, OnDuplicate, UpdateRule
from rowmend.operators.update import (
    apply_update,
    fill_null,
    match_updates,
    patch,
    replace,
)
from rowmend.operators.update_sql import apply_update_sql
from rowmend.plans.configured import run_updates
from rowmend.plans.protected_table import ProtectedTable
from rowmend.plans.revert import revert_version
from rowmend.plans.secrets.managed import ManagedSecrets
from rowmend.plans.secrets.store import SecretStore
from rowmend.plans.table_update import (
    UpdateReport,
    patch_table,
    rehearse_update,
    replace_in_table,
    update_partitions,
    update_table,
    update_table_sql,
)
from rowmend.session import build_session
from rowmend.sources.external import CatalogTable, ConnectorTable, warehouse_table
from rowmend.sources.inline import inline_rows
from rowmend.sources.naming import open_table
from rowmend.sources.versioned import VersionedTable
from rowmend.streaming.updates import keep_updated

__all__ = [
    "CatalogTable",
    "ConnectorTable",
    "ManagedSecrets",
    "Mode",
    "OnDuplicate",
    "ProtectedTable",
    "PublishGate",
    "SecretStore",
    "UpdateReport",
    "UpdateRule",
    "VersionedTable",
    "apply_update",
    "apply_update_sql",
    "build_session",
    "column_key",
    "fill_null",
    "inline_rows",
    "keep_updated",
    "match_updates",
    "open_table",
    "patch",
    "patch_table",
    "protect",
    "rehearse_update",
    "replace",
    "replace_in_table",
    "revert_version",
    "run_updates",
    "unprotect",
    "update_partitions",
    "update_protected",
    "update_table",
    "update_table_sql",
    "warehouse_table",
]
