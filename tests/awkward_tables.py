"""Small synthetic tables with the sample schemas, full of edge cases: nulls, ties, duplicates and cycles."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [f"E{number}" for number in range(24)] + [
    "e1",
    " E2",
    "E3\t",
    "",
    " \t",
    "É4",
    "é4",
    "ß",
    "SS",
    "E5\n",
    "E6\0",
]
NAMES = [
    "Ann",
    "ann",
    " Ann",
    "",
    "Zoë",
    "Zoë",
    "\U0001f600",
    "～",
    'Bo "B", Jr',
    "null",
]
DEPARTMENTS = ["Sales", "sales", "", "Ops", "Law", "Lab", "Art", "Tax", "Sea"]
SALARIES = [0, -1, 100, 100, 200, 300, 2**31 - 1, -(2**31)]
INSTANTS = [
    datetime(1, 1, 1, tzinfo=UTC),
    datetime(1582, 10, 10, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 6, 29, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 6, 30, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 12, 31, 23, tzinfo=UTC),
    datetime(9999, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
]
PERIODS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2024, 12, 1),
    date(2025, 1, 1),
    date(2025, 12, 31),
]
FLOATS = [0.0, 0.5, 1.0, -3.0, float("nan"), float("inf")]
AMOUNTS = [Decimal("0.00"), Decimal("-1.50"), Decimal("9999999999.99")]
COLUMN_LISTS = [
    ["name", "salary", "department"],
    ["Department", "SALARY", "salary", "emp_id"],
    ["name", "salary"],
    ["name"],
    ["name", None],
    ["salary "],
    ["ſalary"],
    ["EMP_ID"],
    [],
]
CSV_FIELDS = [
    "",
    '""',
    "Ann",
    '"a,b"',
    '"a""b"',
    '""""',
    " x",
    'a"b',
    '"open',
    '"a"b',
    "null",
    "\\N",
    '"l\nl"',
]
CSV_SALARIES = [
    "",
    '""',
    "5",
    '"6"',
    "-0",
    "007",
    "+1",
    " 1",
    "1.0",
    "2147483648",
    "-2147483648",
    "٤",
]
JSON_MEMBERS = [
    '"name":null',
    '"name":"A\\u00e9\\n\\ud83d\\ude00"',
    '"name":""',
    '"name":5',
    '"n\\u0061me":"escaped"',
    '"salary":null',
    '"salary": -7 ',
    '"salary":7.0',
    '"salary":1e3',
    '"salary":"7"',
    '"salary":2147483648',
    '"salary":' + "9" * 1_200,
    '"salary":[1]',
    '"department":"Ops"',
    '"department":null',
    '"Department":"Ops"',
]


def write_awkward_tables(sample_dir, folder, seed=1):
    rng = random.Random(seed)
    pick = rng.choice

    def pick_or_null(values):
        return None if rng.random() < 0.25 else pick(values)

    def make_ids(count):
        return [-(2**63), *range(-5, count - 7), 2**63 - 1]

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_employee(choose):
        return dict(
            emp_id=choose(IDS),
            name=choose(NAMES),
            salary=choose(SALARIES),
            department=choose(DEPARTMENTS),
        )

    def make_payroll_row():
        return dict(
            emp_id=pick_or_null(IDS[:5]),
            pay_period=pick_or_null(PERIODS),
            pay_code=pick_or_null(["BASE", "base", ""]),
            amount=pick_or_null(AMOUNTS),
            hours_worked=pick_or_null(FLOATS),
            booking=pick_or_null(
                [
                    dict(cost_center=None, share_pct=None),
                    dict(cost_center="C", share_pct=5),
                ]
            ),
            pay_tags=pick_or_null([[], [None], ["b", "a"]]),
            memo=pick_or_null(NAMES),
        )

    def make_update_line(number):
        if number % 2:
            fields = [
                pick(IDS),
                pick(CSV_FIELDS),
                pick(CSV_SALARIES),
                pick(CSV_FIELDS),
                "x",
            ]
            return dict(
                file_format="csv", body=",".join(fields[: pick([3, 4, 4, 4, 4, 4, 5])])
            )
        members = [
            f'"emp_id":"{pick(IDS[:24])}"',
            *rng.sample(JSON_MEMBERS, pick([0, 1, 1, 2])),
        ]
        return dict(
            file_format="json",
            body="{" + ",".join(members) + pick(["}", "}", "}", "} ", "", "}{}", ",}"]),
        )

    edge_case_bodies = [
        None,
        "",
        "emp_id,name,salary,department",
        "{}",
        "null",
        '{"emp_id":1}',
        "{'emp_id':'E1'}",
    ]
    lines = [make_update_line(number) for number in range(600)]
    lines += [
        dict(file_format=fmt, body=body)
        for fmt in ("csv", "json", "CSV")
        for body in edge_case_bodies
    ]
    keys = _read_sample_rows(sample_dir, "crypto_keys")
    for key in keys[::7]:
        key["key_bytes"] = key["key_bytes"] and key["key_bytes"][:16]

    tables = {
        "employees": add_duplicates([make_employee(pick) for _ in range(45)]),
        "employee_master": [
            dict(
                make_employee(pick_or_null),
                record_id=number,
                manager_id=pick_or_null(IDS),
                superseded_by=pick_or_null(IDS),
                cost_center=pick([None, None, None, "", "C1", "C2"]),
                site=pick_or_null(["", "North"]),
                grade=pick_or_null([-5, 1, 2, 2**31 - 1]),
                fte=pick_or_null(FLOATS),
                hire_date=pick_or_null(
                    [date(1900, 1, 1), date(2020, 2, 29), date(9999, 12, 31)]
                ),
                modified_at=pick_or_null(INSTANTS),
                ytd_pay=pick_or_null(AMOUNTS),
                national_id=pick_or_null(NAMES),
                notes=pick_or_null([*NAMES, "line\r\n\0é" * 9_000]),
            )
            for number in make_ids(70)
        ],
        "employee_updates": add_duplicates(
            [
                dict(
                    make_employee(pick_or_null),
                    update_id=number,
                    changed_at=pick_or_null(INSTANTS),
                    received_at=pick(INSTANTS),
                    batch_id=rng.randrange(64),
                    audit_wrong=pick_or_null([True, False]),
                )
                for number in make_ids(500)
            ]
        ),
        "salary_updates": add_duplicates(
            [dict(emp_id=pick(IDS), salary=pick(SALARIES)) for _ in range(35)]
        ),
        "update_batches": [
            dict(
                batch_id=number,
                source_system=pick(
                    [
                        "hr_core",
                        "payroll",
                        "Payroll",
                        "directory",
                        "legacy_sync",
                        "unlisted",
                    ]
                ),
                update_mode=pick(
                    [
                        "patch",
                        "fill_null",
                        "fill_null",
                        "replace",
                        "replace",
                        "PATCH",
                        None,
                    ]
                ),
                column_names=pick([*COLUMN_LISTS, *COLUMN_LISTS[:3], None]),
                loaded_at=pick(INSTANTS),
            )
            for number in range(60)
        ],
        "update_lines": [
            dict(
                row,
                line_id=number,
                file_name="drop",
                line_no=number + 1,
                dropped_at=INSTANTS[1],
            )
            for number, row in enumerate(lines)
        ],
        "payroll_entries": add_duplicates([make_payroll_row() for _ in range(150)]),
        "payroll_corrections": add_duplicates(
            [
                dict(
                    make_payroll_row(),
                    correction_id=number,
                    corrected_at=pick_or_null(INSTANTS),
                )
                for number in make_ids(200)
            ]
        ),
        "departments": [
            dict(
                department=name,
                division=pick_or_null(NAMES),
                site=pick_or_null(NAMES),
                merged_into=pick_or_null([*DEPARTMENTS, "Gone"]),
            )
            for name in DEPARTMENTS[1:]
        ],
        "crypto_keys": keys,
        "secret_versions": add_duplicates(
            _read_sample_rows(sample_dir, "secret_versions")
        ),
        "secret_requests": add_duplicates(
            [
                dict(
                    request_id=number,
                    secret_id=pick_or_null(["", "new", "New", row["secret_id"]]),
                    key_id=pick_or_null([row["key_id"], "hr-columns", "HR-COLUMNS"]),
                    secret_text=pick_or_null(NAMES),
                    requested_at=pick(INSTANTS),
                )
                for number, row in enumerate(
                    _read_sample_rows(sample_dir, "secret_requests")
                )
            ]
        ),
        "orders": [
            dict(o_orderkey=number, o_totalprice=pick_or_null(FLOATS))
            for number in range(30)
        ],
        "lineitem": add_duplicates(
            [
                dict(l_orderkey=rng.randrange(40), l_extendedprice=pick_or_null(FLOATS))
                for _ in range(50)
            ]
        ),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def write_empty_tables(sample_dir, folder):
    """Write every table empty except ``crypto_keys``, since the column encryption jobs correctly fail without keys."""
    for path in Path(sample_dir).glob("*.parquet"):
        table = (
            pq.read_table(path)
            if path.stem == "crypto_keys"
            else pq.read_schema(path).empty_table()
        )
        pq.write_table(table, Path(folder) / path.name)


def _read_sample_rows(sample_dir, table_name):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
