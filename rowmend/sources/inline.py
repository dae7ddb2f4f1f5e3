"""Create DataFrames from small lists of rows defined inline in Python."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructField, StructType

from rowmend.errors import SchemaMismatchError
from rowmend.functions.names import quote_identifier


def inline_rows(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: StructType | str | Sequence[str],
) -> DataFrame:
    """Create a DataFrame from ``rows``, which may be empty.

    If ``schema`` is a ``StructType`` or DDL string, every value is validated for type and nullability.
    If it is a list of column names, types are inferred and integers are 64-bit.

    Rows are passed to Spark through Arrow. Unlike a parallelised list, this gives the planner size
    statistics, so it broadcasts a small update instead of shuffling the target.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    for row_number, row in enumerate(rows, start=1):
        if len(row) != len(schema):
            raise SchemaMismatchError(
                f"inline row {row_number} has {len(row)} values for {len(schema)} columns"
            )
    columns = [[row[index] for row in rows] for index in range(len(schema))]
    if not isinstance(schema, StructType):
        return spark.createDataFrame(pa.table(columns, names=list(schema)))
    arrays = [_to_arrow_array(values, field) for values, field in zip(columns, schema)]
    return spark.createDataFrame(pa.table(arrays, names=schema.names), schema)


def _to_arrow_array(values: list, field: StructField) -> pa.Array:
    label = f"column {quote_identifier(field.name)}"
    if not field.nullable and any(value is None for value in values):
        raise SchemaMismatchError(
            f"{label} is declared not null but an inline row has no value for it"
        )
    type_error = SchemaMismatchError(
        f"{label} is {field.dataType.simpleString()} and cannot hold an inline value"
    )
    if isinstance(field.dataType, IntegralType) and not all(
        isinstance(value, int | None) for value in values
    ):
        raise type_error
    try:
        return pa.array(values, to_arrow_type(field.dataType))
    except (pa.ArrowException, OverflowError) as error:
        raise type_error from error
