"""Resolve table references supplied by callers or configuration files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rowmend.sources.external import CatalogTable, ConnectorTable
from rowmend.sources.table import Table
from rowmend.sources.versioned import VersionedTable

TableName = Table | str | Mapping


def open_table(spark: SparkSession, table_ref: TableName) -> Table:
    """Resolve ``table_ref`` to a `Table`.

    * a string with a slash: the path of a versioned table, falling back to read-only Parquet files;
    * any other string: a table or view in the session catalog, such as ``hr.employees``;
    * a mapping with ``format`` and ``options``: any Spark data source.
    """
    if isinstance(table_ref, Table):
        return table_ref
    if isinstance(table_ref, Mapping):
        return ConnectorTable(spark, table_ref["format"], table_ref.get("options", {}))
    if "/" not in table_ref:
        return CatalogTable(spark, table_ref)
    table = VersionedTable(spark, table_ref)
    return (
        table
        if table.exists()
        else ConnectorTable(spark, "parquet", {"path": table_ref})
    )


def qualify_table_name(dataset: str, table: str) -> str:
    """Qualify ``table`` with ``dataset``, which is either a directory or a catalog namespace."""
    return f"{dataset.rstrip('/')}/{table}" if "/" in dataset else f"{dataset}.{table}"
