"""Tests for CSV and JSON Lines ingestion. The malformed lines are synthetic."""

import json
import os

import pytest

from rowmend import VersionedTable
from rowmend.operators.sizing import LARGE_TARGET_SETTING
from rowmend.plans.staff.dropped_files import (
    LINE_SCHEMA,
    load_csv_lines,
    load_json_lines,
    update_from_json_files,
)
from rowmend.sources.lines import parse_csv_lines, parse_json_lines, read_lines
from tests.support import database, create_df, collect_sorted_rows, settings, sort_rows

LONG_TEXT = 'long, "quoted" \\ text ' * 20_000

CSV_LINES = {
    None: "blank",
    "": "blank",
    " ": "malformed",
    "emp_id,name,salary,department": "header",
    "a,b,1": "malformed",
    "a,b,1,c,": "malformed",
    'a,"b,1,c': "malformed",
    'a,b"b,1,c': "malformed",
    'a,"b" ,1,c': "malformed",
    "a,b,1,c\n": "malformed",
    '"",b,x,c': "no_key",
    "a,,+1,": "bad_salary",
    "a,, 1,": "bad_salary",
    'a,,"1\n",': "bad_salary",
    "a,,2147483648,": "bad_salary",
    "a,,٤,": "bad_salary",
    'a,"","",': ("a", None, None, None),
    ' a,"x, ""y""",-007,null': (" a", 'x, "y"', -7, "null"),
    '#a,\\N,"-2147483648","two\r\nlines"': ("#a", "\\N", -(2**31), "two\r\nlines"),
    'a,"' + LONG_TEXT.replace('"', '""') + '",,': ("a", LONG_TEXT, None, None),
}
JSON_LINES = {
    None: "blank",
    "null": "malformed",
    '[{"emp_id":"a"}]': "malformed",
    '{"emp_id":"a"': "malformed",
    '{"emp_id":"a"} x': "malformed",
    "{'emp_id':'a'}": "malformed",
    '{"emp_id":"a","salary":01}': "malformed",
    '{"emp_id":"a","salary":NaN}': "malformed",
    '{"emp_id":"a","name":"\\ud800"}': "malformed",
    '{"emp_id":"a","Name":"b"}': "unknown_member",
    '{"emp_id":"a","name":"b","n\\u0061me":"b"}': "repeated_member",
    "{}": "no_key",
    '{"emp_id":null}': "no_key",
    '{"emp_id":1}': "bad_emp_id",
    '{"emp_id":"a","name":true}': "bad_name",
    '{"emp_id":"a","salary":"1"}': "bad_salary",
    '{"emp_id":"a","salary":1.0}': "bad_salary",
    '{"emp_id":"a","salary":1e2}': "bad_salary",
    '{"emp_id":"a","salary":2147483648}': "bad_salary",
    '{"name":"\\"salary\\": 5, \\"","emp_id":"null"}': (
        "null",
        '"salary": 5, "',
        None,
        None,
    ),
    '{"emp_id":""}': ("", None, None, None),
    ' { "salary" : -0 , "emp_id" : "\\ud83d\\ude00\\u0000", "name": " null"}\t': (
        "\U0001f600\0",
        " null",
        0,
        None,
    ),
    json.dumps({"emp_id": "a", "name": LONG_TEXT}): ("a", LONG_TEXT, None, None),
}


def create_lines_df(spark, bodies):
    schema = "line_id int, file_name string, line_no int, body string"
    return create_df(
        spark,
        schema,
        *[(line_id, "drop", line_id + 1, body) for line_id, body in enumerate(bodies)],
    )


@pytest.mark.parametrize(
    ("parse", "cases"), [(parse_csv_lines, CSV_LINES), (parse_json_lines, JSON_LINES)]
)
def test_parser_returns_values_or_error_status_per_line(spark, parse, cases):
    parsed_df = (
        parse(create_lines_df(spark, cases), LINE_SCHEMA)
        .orderBy("line_id")
        .select("status", *LINE_SCHEMA.names)
    )
    expected = [
        (case, None, None, None, None) if isinstance(case, str) else ("ok", *case)
        for case in cases.values()
    ]
    assert [tuple(row) for row in parsed_df.collect()] == expected


@pytest.mark.parametrize(
    ("load", "bodies", "expected", "blank"),
    [
        (
            load_csv_lines,
            ["emp_id,name,salary,department", "a,B,5,", "a,,6,", "a,,61k,"],
            ("a", "A", 6, "Law"),
            [],
        ),
        (
            load_json_lines,
            [
                "",
                '{"emp_id":"a","salary":5}',
                '{"emp_id":"a","name":null}',
                '{"emp_id":"a","salary":"61k"}',
            ],
            ("a", None, 5, "Law"),
            [("drop", 1, "blank", "")],
        ),
    ],
)
def test_load_quarantines_invalid_lines_and_applies_valid_lines(
    spark, tmp_path, load, bodies, expected, blank
):
    target = VersionedTable(spark, f"{tmp_path}/target").create(
        create_df(spark, LINE_SCHEMA, ("a", "A", 1, "Law"))
    )
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    for batch in (bodies, bodies, ['"cut']):
        load(target, create_lines_df(spark, batch), quarantine, f"{tmp_path}/staging")
    assert collect_sorted_rows(target.read()) == [expected]
    invalid_rows = [
        ("drop", 1, "malformed", '"cut'),
        ("drop", 4, "bad_salary", bodies[3]),
    ]
    assert collect_sorted_rows(quarantine.read()) == blank + invalid_rows


def test_lines_are_numbered_across_splits_and_ordered_by_file_mtime(spark, tmp_path):
    files = {
        "z.csv": [f"line {i}" for i in range(2_000)],
        "a.csv": ["first", "", "é"],
        "empty.csv": [],
    }
    for file_index, (name, bodies) in enumerate(files.items()):
        (tmp_path / name).write_bytes(
            "".join(f"{body}\r\n" for body in bodies).encode()
        )
        os.utime(tmp_path / name, (file_index + 1, file_index + 1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        (name, line_no, body)
        for name, bodies in files.items()
        for line_no, body in enumerate(bodies, 1)
    ]
    assert [
        (os.path.basename(line.file_name), line.line_no, line.body) for line in lines
    ] == expected


def test_loads_csv_directly_from_landing_directory(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "pay.csv").write_text(
        "emp_id,name,salary,department\na,,5,\na,,6,\na,,61k,\n"
    )
    target = VersionedTable(spark, f"{tmp_path}/target").create(
        create_df(spark, LINE_SCHEMA, ("a", "A", 1, "Law"))
    )
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    load_csv_lines(
        target, read_lines(spark, f"{tmp_path}/drop"), quarantine, f"{tmp_path}/staging"
    )
    assert collect_sorted_rows(target.read()) == [("a", "A", 6, "Law")]
    assert collect_sorted_rows(quarantine.read().select("line_no", "reason")) == [
        (4, "bad_salary")
    ]


def parse_json_members(body):
    """Parse a line with Python's ``json`` module and return its members, or an empty dict if it is invalid."""
    try:
        pairs = json.loads(body or "", object_pairs_hook=tuple)
    except ValueError:
        return {}
    if (
        not isinstance(pairs, tuple)
        or len(members := dict(pairs)) < len(pairs)
        or members.get("emp_id") is None
    ):
        return {}
    field_types = {"emp_id": str, "name": str, "department": str, "salary": int}
    matches_schema = all(
        name in field_types and type(value) in (field_types[name], type(None))
        for name, value in pairs
    )
    return (
        members
        if matches_schema and -(2**31) <= (members.get("salary") or 0) < 2**31
        else {}
    )


@pytest.mark.parametrize("large_from", ["0", "100000000"])
def test_json_job_matches_sequential_updates(spark, any_data_dir, large_from):
    connection = database(any_data_dir)
    updates_by_emp_id = {}
    for (body,) in connection.sql(
        "SELECT body FROM update_lines WHERE file_format = 'json' ORDER BY line_id"
    ).fetchall():
        if members := parse_json_members(body):
            updates_by_emp_id.setdefault(members["emp_id"], {}).update(members)
    records = connection.sql(
        "SELECT record_id, emp_id, name, salary, department FROM employee_master"
    ).to_arrow_table()
    expected = [
        tuple((record | updates_by_emp_id.get(record["emp_id"], {})).values())
        for record in records.to_pylist()
    ]
    with settings(spark, {LARGE_TARGET_SETTING: large_from}):
        assert collect_sorted_rows(
            update_from_json_files(spark, any_data_dir)
        ) == sort_rows(expected)


def test_each_invalid_json_line_is_quarantined_once(spark, data_dir, tmp_path):
    lines_df = spark.read.parquet(f"{data_dir}/update_lines.parquet").filter(
        "file_format = 'json'"
    )
    target = VersionedTable(spark, f"{tmp_path}/target").ensure(LINE_SCHEMA)
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    for _ in range(2):
        load_json_lines(target, lines_df, quarantine, f"{tmp_path}/staging")
    expected = [
        (line.file_name, line.line_no)
        for line in lines_df.collect()
        if not parse_json_members(line.body)
    ]
    assert collect_sorted_rows(
        quarantine.read().select("file_name", "line_no")
    ) == sort_rows(expected)
