"""Value comparison, size estimation, summation, and checked casts that prevent silent data loss."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from rowmend.errors import SchemaMismatchError
from rowmend.functions.names import quote_identifier

_NESTED_TYPES = (StructType, ArrayType, MapType)
_FLOAT_TYPES = (FloatType, DoubleType)

_NUMBER_PATTERN = r"(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?"
_DATE_ONLY_PATTERN = (
    r"\A\s*+[+-]?[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}(?:[ T]00:00(?::00(?:\.0*+)?)?)?\s*+\z"
)
_SUB_MICROSECOND_PATTERN = r"\.[0-9]{6}0*+[1-9]"

# Spark reports CHAR and VARCHAR columns as strings and stores the declared type in the column metadata.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort and compare values of this type. Maps and variants are not orderable."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def is_distinct_from(left: Column, right: Column, data_type: DataType) -> Column:
    """Test for null-safe inequality: true unless the values are equal or both null."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a comparable form: maps become sorted entries and variants become JSON strings."""
    if is_orderable(data_type):
        return value
    if isinstance(data_type, MapType):
        comparable_map = F.transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return F.array_sort(F.map_entries(comparable_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)


def literal(value: object) -> Column:
    """Like ``lit``, but dates before 1583 are neither shifted nor rejected."""
    return F.expr(f"DATE '{value}'") if type(value) is date else F.lit(value)


def null_safe_isin(value: Column, choices: Collection) -> Column:
    """Like ``isin``, but ``choices`` may include null, and dates before 1583 are neither shifted nor rejected."""
    matches_non_null = value.isin(
        [literal(choice) for choice in choices if choice is not None]
    )
    return matches_non_null | value.isNull() if None in choices else matches_non_null


def estimate_byte_size(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of ``value`` in bytes: an 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            variable_size = F.octet_length(value)
        case StructType():
            variable_size = sum(
                (
                    estimate_byte_size(value[field.name], field.dataType)
                    for field in data_type
                ),
                start=F.lit(8),
            )
        case ArrayType(elementType=element_type):
            variable_size = F.aggregate(
                value,
                F.expr("16L"),
                lambda acc, item: acc + estimate_byte_size(item, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            variable_size = estimate_byte_size(
                F.map_entries(value), ArrayType(entry_type)
            )
        case VariantType():
            variable_size = F.octet_length(F.to_json(value))
        case _:
            return F.lit(8)
    return F.coalesce(variable_size, F.expr("0L")) + 8


def price_sum(price: Column) -> Column:
    """Sum floating-point prices deterministically, regardless of aggregation order.

    Whole-cent prices are summed as cents, which is exact up to 90 trillion. Other values, such
    as fractional cents, NaN or infinity, are summed without conversion.
    """
    cents = F.rint(price * 100)
    is_whole_cents = (F.abs(cents) < 2.0**53) & (cents / 100 == price)
    return F.sum(F.when(~is_whole_cents, 0).otherwise(cents)) / 100 + F.sum(
        F.when(is_whole_cents, 0).otherwise(price)
    )


def checked_cast(
    value: Column, source_type: DataType, target_type: DataType, column_name: str
) -> Column:
    """Cast ``value`` to ``target_type``, failing the job with an error naming ``column_name`` if the cast is lossy.

    Overflow, precision loss and partially parsed strings all fail, whether or not the session is
    in ANSI mode. The error message omits the value because it may be sensitive. Struct fields are matched by
    name, whereas a plain cast matches them by position.
    """
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, NullType):
        return value.cast(target_type)
    if isinstance(source_type, _NESTED_TYPES) or isinstance(target_type, _NESTED_TYPES):
        return _nested_cast(value, source_type, target_type, column_name)
    converted = value.try_cast(target_type)
    return _value_or_raise(
        value.isNull() | _is_lossless_cast(value, converted, source_type, target_type),
        converted,
        column_name,
        target_type.simpleString(),
    )


def checked_length(value: Column, field: StructField) -> Column:
    """Return ``value``, failing the job if it exceeds the length limit of a ``CHAR`` or ``VARCHAR`` column.

    Spark only checks the length on insert, after it has already truncated the table.
    """
    type_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(_CHAR_VARCHAR_METADATA_KEY, "")
    )
    if not type_match:
        return value
    is_valid = value.isNull() | (F.length(F.rtrim(value)) <= int(type_match[1]))
    return _value_or_raise(is_valid, value, field.name, type_match[0]).alias(field.name)


def _value_or_raise(
    is_valid: Column, value: Column, column_name: str, type_name: str
) -> Column:
    message = f"column {quote_identifier(column_name)} cannot hold an update value: it does not fit {type_name}"
    return F.when(is_valid, value).otherwise(F.raise_error(message))


def _is_lossless_cast(
    value: Column, converted: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, StringType):
        return converted.isNotNull() & _is_lossless_string_cast(
            value, converted, target_type
        )
    if not isinstance(target_type, _FLOAT_TYPES):
        return converted.try_cast(source_type) == value
    if isinstance(source_type, FractionalType):
        # Also allow a round trip via string: 0.1 has no exact float representation, but the nearest prints as 0.1.
        return (converted.try_cast(source_type) == value) | (
            converted.cast("string").try_cast(source_type) == value
        )
    return (converted.try_cast(source_type) == value) & (converted < 2.0**63)


def _is_lossless_string_cast(
    text: Column, converted: Column, target_type: DataType
) -> Column:
    """Return whether Spark's lenient parser converted ``text`` without losing information."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    match target_type:
        case DecimalType(scale=scale):
            return (num_digits == 0) | (
                num_digits - F.length(integer_part) - scale
                <= F.coalesce(exponent.try_cast("long"), F.lit(0))
            )
        case FloatType() | DoubleType():
            as_double = text.try_cast("double")
            as_long = text.try_cast("long")
            in_range = (num_digits == 0) | (
                (as_double != 0) & (F.abs(as_double) != float("inf"))
            )
            is_exact = F.when(
                as_long.isNull(),
                _is_lossless_cast(as_double, converted, DoubleType(), target_type),
            )
            return in_range & F.coalesce(
                is_exact, _is_lossless_cast(as_long, converted, LongType(), target_type)
            )
        case DateType():
            return text.rlike(_DATE_ONLY_PATTERN)
        case TimestampType() | TimestampNTZType():
            return ~text.rlike(_SUB_MICROSECOND_PATTERN)
    return F.lit(True)


def _nested_cast(
    value: Column, source_type: DataType, target_type: DataType, column_name: str
) -> Column:
    match source_type, target_type:
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: checked_cast(
                    item, source_type.elementType, target_type.elementType, column_name
                ),
            )
        case MapType(), MapType():
            with_cast_keys = F.transform_keys(
                value,
                lambda key, _: checked_cast(
                    key, source_type.keyType, target_type.keyType, column_name
                ),
            )
            return F.transform_values(
                with_cast_keys,
                lambda _, item: checked_cast(
                    item, source_type.valueType, target_type.valueType, column_name
                ),
            )
        case StructType(), StructType() if _field_names(source_type) == _field_names(
            target_type
        ):
            source_fields = {field.name.lower(): field for field in source_type}
            fields = []
            for field in target_type:
                source_field = source_fields[field.name.lower()]
                fields.append(
                    checked_cast(
                        value[source_field.name],
                        source_field.dataType,
                        field.dataType,
                        column_name,
                    ).alias(field.name)
                )
            return F.when(value.isNotNull(), F.struct(*fields))
    raise incompatible_types_error(column_name, source_type, target_type)


def _field_names(struct_type: StructType) -> list[str]:
    return sorted(name.lower() for name in struct_type.names)


def incompatible_types_error(
    column_name: str, source_type: DataType, target_type: DataType
) -> SchemaMismatchError:
    """Build the error for an update column whose type cannot be cast to the target column's type."""
    return SchemaMismatchError(
        f"column {quote_identifier(column_name)} is {target_type.simpleString()} and cannot take {source_type.simpleString()}"
    )
