"""Read and parse updates from line-delimited CSV or JSON.

Each line is a row with ``file_name``, ``line_no``, ``body`` and a ``line_id`` that increases in arrival
order. Parsing never fails a job: each line gets a ``status``. Spark's built-in readers tolerate invalid
quoting, duplicate JSON members and trailing text, so each line is validated against a regular
expression before its values are used.

Schemas may contain only string and integer columns. The non-nullable columns form the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from rowmend.errors import SchemaMismatchError
from rowmend.functions.names import quote_identifier
from rowmend.operators.evaluation import with_pushdown_barrier
from rowmend.operators.lookup import look_up
from rowmend.sources.staging import stage

STATUS_OK = "ok"
CSV_SKIPPED_STATUSES = ("blank", "header")

_INTEGER = r"\A-?[0-9]++\z"

# RFC 4180 and RFC 8259. Possessive quantifiers avoid backtracking and stack growth on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_ESCAPE = r'\\(?:["\\/bfnrt]|u(?i:(?!d[89a-f])[0-9a-f]{4}|d[89ab][0-9a-f]{2}\\(?-i:u)d[c-f][0-9a-f]{2}))'
_JSON_STRING = rf'"(?:[^"\\\x00-\x1f]++|{_JSON_ESCAPE})*+"'
_JSON_SCALAR = rf"(?:{_JSON_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
_JSON_MEMBER = f"{_JSON_STRING}{_JSON_SPACE}:{_JSON_SPACE}({_JSON_SCALAR}){_JSON_SPACE}"
_JSON_MEMBERS = f"(?:{_JSON_MEMBER}(?:,{_JSON_SPACE}{_JSON_MEMBER})*+)?"
_FLAT_JSON_OBJECT = rf"\A{_JSON_SPACE}\{{{_JSON_SPACE}{_JSON_MEMBERS}\}}{_JSON_SPACE}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the text files under ``path``. Arrival order is file modification time, then name.

    Large files are read in parallel blocks and never collected into one partition. Lines are staged
    with their positions so that task retries and source file changes cannot affect them. Line numbers
    are then offset by the line count of the file's preceding blocks.
    """
    raw_df = spark.read.text(path).selectExpr(
        "value AS body",
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS dropped_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
    )
    lines = stage(raw_df).read()
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = (
        lines.groupBy("file_name", "block")
        .agg(F.min("position").alias("start"), F.count("*").alias("lines"))
        .withColumn("lines_before", F.sum("lines").over(preceding_window))
    )
    return (
        look_up(
            lines, stage(block_offsets_df).read(), ["file_name", "block"], "counted"
        )
        .withColumn(
            "line_no",
            F.expr("coalesce(counted.lines_before, 0) + position - counted.start + 1"),
        )
        .select(
            F.struct("dropped_at", "file_name", "line_no").alias("line_id"),
            "file_name",
            "line_no",
            "body",
        )
    )


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines, adding ``status`` and the columns of ``schema``, which are null for invalid lines.

    The status is the first that applies: ``blank``, ``header``, ``malformed`` (invalid quoting or the
    wrong number of fields), ``no_key``, ``bad_<column>``, ``ok``. Whitespace is preserved, and an empty
    field, quoted or not, is null.
    """
    _require_supported_types(schema)
    body = F.col("body")
    record_pattern = r"\A" + ",".join([_CSV_FIELD] * len(schema)) + r"\z"
    fields = F.regexp_extract_all(
        F.concat(body, F.lit(",")), F.lit(f"{_CSV_FIELD},"), 1
    )
    df = with_pushdown_barrier(
        lines, _fields=F.when(body.rlike(record_pattern), fields)
    )

    raw_values = {
        name: _unquote_csv_field(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    values = {
        field.name: _cast_to_field_type(raw_values[field.name], field)
        for field in schema
    }
    status = (
        F.when(body.isNull() | (body == ""), "blank")
        .when(body == ",".join(schema.names), "header")
        .when(F.isnull("_fields"), "malformed")
    )
    has_value = {name: raw_value.isNotNull() for name, raw_value in raw_values.items()}
    return _with_validation_status(df, schema, status, has_value, values).drop(
        "_fields"
    )


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines, adding ``status``, ``members`` and the columns of ``schema`` (null for invalid lines).

    ``members`` lists the names present in a line, to distinguish an explicit null from a missing member.
    The status is the first that applies: ``blank``, ``malformed`` (not exactly one flat JSON object),
    ``unknown_member``, ``repeated_member``, ``no_key``, ``bad_<column>``, ``ok``. Names are
    case-sensitive and types are not coerced: neither ``"5"`` nor ``5.0`` is an integer.
    """
    _require_supported_types(schema)
    body = F.col("body")
    syntax_checked_df = with_pushdown_barrier(
        lines, _sound=F.when(body.rlike(_FLAT_JSON_OBJECT), body)
    )
    df = with_pushdown_barrier(
        syntax_checked_df,
        _object=F.from_json("_sound", "map<string,string>"),
        _tokens=F.regexp_extract_all("_sound", F.lit(_JSON_MEMBER), 1),
    ).withColumn("members", F.map_keys("_object"))

    # Spark's parser decodes escape sequences, while the raw tokens preserve each value's JSON type.
    tokens = {
        name: F.get("_tokens", F.array_position("members", name).cast("int") - 1)
        for name in schema.names
    }
    values = {
        field.name: _parse_json_value(tokens[field.name], field) for field in schema
    }
    status = (
        F.when(body.isNull() | (body == ""), "blank")
        .when(F.isnull("_object"), "malformed")
        .when(
            F.size(F.array_except("members", F.lit(schema.names))) > 0, "unknown_member"
        )
        .when(
            F.size(F.array_distinct("members")) < F.size("members"), "repeated_member"
        )
    )
    has_value = {
        name: token.isNotNull() & (token != "null") for name, token in tokens.items()
    }
    return _with_validation_status(df, schema, status, has_value, values).drop(
        "_sound", "_object", "_tokens"
    )


def clear_valid_line_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid lines, roughly halving the data size. Only invalid lines need their raw text."""
    return parsed_df.withColumn(
        "body", F.when(F.col("status") != STATUS_OK, F.col("body"))
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed_df.filter(F.col("status") == STATUS_OK)


def filter_rejected_lines(
    parsed_df: DataFrame, skipped_statuses: Sequence[str] = ()
) -> DataFrame:
    """Return the file, line number, ``reason`` and text of each invalid line, excluding ``skipped_statuses``."""
    rejected_df = parsed_df.filter(~F.col("status").isin(STATUS_OK, *skipped_statuses))
    return rejected_df.select(
        "file_name", "line_no", F.col("status").alias("reason"), "body"
    )


def _require_supported_types(schema: StructType) -> None:
    for field in schema:
        if not isinstance(field.dataType, (StringType, IntegralType)):
            raise SchemaMismatchError(
                f"column {quote_identifier(field.name)} must be text or an integer to be read from lines"
            )


def _unquote_csv_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_to_field_type(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return raw_value
    return F.when(raw_value.rlike(_INTEGER), raw_value.try_cast(field.dataType))


def _parse_json_value(token: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.when(
            token.startswith('"'), F.try_element_at("_object", F.lit(field.name))
        )
    return _cast_to_field_type(token, field)


def _with_validation_status(
    df: DataFrame,
    schema: StructType,
    status: Column,
    has_value: dict[str, Column],
    values: dict[str, Column],
) -> DataFrame:
    """Extend ``status`` with the key and type checks shared by CSV and JSON, and add the values of valid lines."""
    df = with_pushdown_barrier(
        df, _values=F.struct(*[value.alias(name) for name, value in values.items()])
    )
    for field in schema:
        if not field.nullable:
            status = status.when(~has_value[field.name], "no_key")
    for name in schema.names:
        status = status.when(
            has_value[name] & F.col("_values")[name].isNull(), f"bad_{name}"
        )
    is_valid = F.col("status") == STATUS_OK
    return (
        with_pushdown_barrier(df, status=status.otherwise(STATUS_OK))
        .withColumns(
            {name: F.when(is_valid, F.col("_values")[name]) for name in schema.names}
        )
        .drop("_values")
    )
