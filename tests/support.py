"""Shared test helpers."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from rowmend import inline_rows


def create_df(spark, schema, *rows):
    return inline_rows(spark, rows, schema)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted so the order is independent of partitioning."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def at(day, hour=0, month=1):
    return datetime(2025, month, day, hour, tzinfo=UTC)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def database(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's result, allowing for rounding error in float sums."""
    actual = result_df.toArrow()
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [_normalize_arrow_type(field.type) for field in actual.schema] == [
        _normalize_arrow_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_arrow_rows(actual), _get_sorted_arrow_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_arrow_type(data_type):
    return (
        data_type.id
        if pa.types.is_nested(data_type) or pa.types.is_timestamp(data_type)
        else data_type
    )


def _get_sorted_arrow_rows(table):
    columns = [
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
        for values in table.columns
    ]
    return sort_rows(zip(*[values.to_pylist() for values in columns]))


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
