"""Schema validation for inputs and staged tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.errors import CheckFailedError, SchemaMismatchError
from rowmend.functions.names import (
    ColumnNameResolver,
    column,
    quote_identifier,
    quote_identifiers,
)


def require_schema(df: DataFrame, schema: StructType, role: str) -> None:
    """Raise if ``df`` is missing a declared column, has a type mismatch, or has nulls in a non-nullable column.

    Spark does not enforce nullability when reading Parquet, so checking it takes one pass over the data.
    """
    _, null_counts = _count_rows_and_nulls(df, schema, role)
    if invalid_cols := [name for name, count in null_counts.items() if count]:
        raise SchemaMismatchError(
            f"the {role} holds nulls in {', '.join(quote_identifiers(invalid_cols))}, declared not null"
        )


class PublishGate:
    """Validates that staged data keeps the table's row count and has no nulls in non-nullable columns.

    After a run, ``violations`` holds the violation count for each check, whether or not all passed.
    """

    def __init__(self, schema: StructType):
        self.declared = schema
        self.violations: dict[str, int] = {}

    def __call__(self, current_df: DataFrame, staged_df: DataFrame) -> None:
        row_count, null_counts = _count_rows_and_nulls(
            staged_df, self.declared, "staged table"
        )
        self.violations = {"row_count": abs(row_count - current_df.count())}
        self.violations |= {
            f"{name}_not_null": count for name, count in null_counts.items()
        }
        if any(self.violations.values()):
            raise CheckFailedError(self.violations)


def _count_rows_and_nulls(
    df: DataFrame, schema: StructType, role: str
) -> tuple[int, dict[str, int]]:
    for field, name in zip(schema, ColumnNameResolver(df, role).of_all(schema.names)):
        actual = df.schema[name].dataType.simpleString()
        expected = field.dataType.simpleString()
        if actual != expected:
            raise SchemaMismatchError(
                f"column {quote_identifier(name)} of the {role} is {actual}, declared as {expected}"
            )
    required_cols = [field.name for field in schema if not field.nullable]
    total, *null_counts = df.agg(
        F.count("*"), *[F.count_if(column(name).isNull()) for name in required_cols]
    ).first()
    return total, dict(zip(required_cols, null_counts))
