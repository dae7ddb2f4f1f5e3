"""Tests for side-output tables, monthly runs and the CLI."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from rowmend import VersionedTable
from rowmend.cli import main
from rowmend.errors import SchemaMismatchError
from rowmend.plans.operations.monthly import MonthlySalaryRuns
from rowmend.plans.payroll.totals import correct_pay
from rowmend.plans.staff.overwrites import apply_salary_list
from rowmend.plans.staff.repair import deduplicate_employees
from tests.support import at, create_df, collect_sorted_rows

EMPLOYEE_SCHEMA = "emp_id string, name string, salary int, department string"


@pytest.fixture
def table(spark, tmp_path):
    def make_table(name, schema=None, *rows):
        versioned_table = VersionedTable(spark, f"{tmp_path}/{name}")
        return (
            versioned_table.create(create_df(spark, schema, *rows))
            if schema
            else versioned_table
        )

    return make_table


@pytest.fixture
def staff(table):
    return table(
        "staff", EMPLOYEE_SCHEMA, ("a", "Ann", 1, "Law"), ("b", "Bo", 2, "Ops")
    )


def test_salary_list_quarantines_conflicting_updates_and_prints_result(
    spark, table, staff, tmp_path, capsys
):
    salary_list = table(
        "list",
        "emp_id string, salary int",
        ("a", 777),
        ("a", 777),
        ("b", 5),
        ("b", 5),
        ("b", 6),
    )
    quarantine = table("withheld")
    apply_salary_list(spark, staff, salary_list, quarantine, f"{tmp_path}/staging")
    assert collect_sorted_rows(staff.read()) == [
        ("a", "Ann", 777, "Law"),
        ("b", "Bo", 2, "Ops"),
    ]
    assert collect_sorted_rows(quarantine.read()) == [("b", 5), ("b", 6)]
    assert "777" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("schema", "row", "message"),
    [
        ("emp_id string, salary int", ("a", None), "holds nulls in `salary`"),
        ("emp_id string, salary bigint", ("a", 1), "is bigint, declared as int"),
        ("emp_id string", ("a",), "no column `salary`"),
    ],
)
def test_salary_list_rejects_schema_mismatch(
    spark, table, staff, tmp_path, schema, row, message
):
    with pytest.raises(SchemaMismatchError, match=message):
        apply_salary_list(
            spark,
            staff,
            table("list", schema, row),
            table("withheld"),
            f"{tmp_path}/staging",
        )
    assert staff.version().number == 1


def test_deduplication_keeps_one_row_per_id_and_saves_discarded_variants(
    table, tmp_path
):
    common_row = ("a", "Ann", 1, "Law")
    rare_row = ("a", "Ann", 9, "Law")
    other_row = ("b", "Bo", 2, "Ops")
    target = table(
        "staff", EMPLOYEE_SCHEMA, common_row, common_row, rare_row, other_row, other_row
    )
    discarded = table("discarded")
    deduplicate_employees(target, discarded, f"{tmp_path}/staging")
    assert collect_sorted_rows(target.read()) == [common_row, other_row]
    assert collect_sorted_rows(discarded.read()) == [(*rare_row, 1)]


def test_pay_total_overflow_leaves_master_unchanged(spark, table, tmp_path):
    payroll_schema = (
        "emp_id string, pay_period date, pay_code string, amount decimal(5,2)"
    )
    payroll = table(
        "payroll",
        payroll_schema,
        *[("a", date(2025, month, 1), "BASE", Decimal(400)) for month in (1, 2)],
    )
    master = table("master", "emp_id string, ytd_pay decimal(5,2)", ("a", Decimal(1)))
    correction = ("a", date(2025, 1, 1), "BASE", Decimal(600), at(1), 1)
    corrections_df = create_df(
        spark,
        f"{payroll_schema}, corrected_at timestamp, correction_id int",
        correction,
    )
    with pytest.raises(Exception, match="column `ytd_pay` cannot hold"):
        correct_pay(payroll, corrections_df, master, 2025, f"{tmp_path}/staging")
    assert collect_sorted_rows(payroll.read().select("amount")) == [(400,), (600,)]
    assert (master.version().number, collect_sorted_rows(master.read())) == (
        1,
        [("a", 1)],
    )


def test_monthly_runs_resume_after_interruption_and_ignore_stale_late_updates(
    spark, table, staff, monkeypatch
):
    updates_df = create_df(
        spark,
        "update_id int, emp_id string, salary int, changed_at timestamp, received_at timestamp",
        (1, "a", 50, at(20), at(31, 23)),
        (2, "a", 10, at(10), at(1, month=2)),
        (3, "b", 20, None, at(2, month=2)),
        (4, "a", 60, at(1, month=4), at(1, month=4)),
        (5, None, 70, None, datetime(9999, 12, 31, tzinfo=UTC)),
    )
    runs = MonthlySalaryRuns(staff, table("winners"))
    runs.catch_up(updates_df, complete_until=date(2025, 1, 31))

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(staff, "publish", raise_interrupted)
        runs.catch_up(updates_df, date.max)
    runs.catch_up(updates_df, date.max)
    final_version = staff.version()
    runs.catch_up(updates_df, date.max)
    assert staff.version() == final_version
    assert collect_sorted_rows(runs.history()) == [
        (date(2025, 1, 1), 1, 1, 1, 52),
        (date(2025, 2, 1), 2, 1, 1, 70),
        (date(2025, 4, 1), 1, 1, 1, 80),
        (date(9999, 12, 1), 1, 0, 0, 80),
    ]


def test_mid_month_run_does_not_skip_later_updates(spark, table, staff):
    schema = "update_id int, emp_id string, salary int, changed_at timestamp, received_at timestamp"
    updates_df = create_df(
        spark, schema, (1, "a", 50, at(2), at(2)), (2, "b", 60, at(20), at(20))
    )
    runs = MonthlySalaryRuns(staff, table("winners"))
    runs.catch_up(updates_df.filter("update_id = 1"), complete_until=date(2025, 1, 4))
    assert runs.history().isEmpty()
    runs.catch_up(updates_df, complete_until=date(2025, 1, 31))
    assert collect_sorted_rows(staff.read().select("salary")) == [(50,), (60,)]


def test_cli_adopts_updates_and_rolls_back_table(spark, tmp_path, capsys):
    source_path = f"{tmp_path}/source"
    table_path = f"{tmp_path}/table"
    create_df(spark, "k int, v int", (1, 1)).write.parquet(source_path)
    (tmp_path / "new.csv").write_text("k,v\n1,5\n")
    updates_config = {
        "format": "csv",
        "options": {"path": f"{tmp_path}/new.csv", "header": "true"},
    }
    valid_job = {"target": table_path, "updates": updates_config, "keys": ["k"]}
    jobs = {"misspelt": valid_job | {"colums": ["v"]}, "good": valid_job}
    (tmp_path / "jobs.json").write_text(
        json.dumps({"staging": f"{tmp_path}/staging", "jobs": jobs})
    )

    assert main(["adopt", source_path, table_path], spark) == 0
    for options, expected_value in [(["--dry-run"], 1), ([], 5)]:
        assert main(["run", f"{tmp_path}/jobs.json", *options], spark) == 1
        results = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
        assert [(result["status"], result["changed_rows"]) for result in results] == [
            ("failed", None),
            ("ok", 1),
        ]
        assert collect_sorted_rows(VersionedTable(spark, table_path).read()) == [
            (1, expected_value)
        ]
    assert [main(["rollback", table_path], spark) for _ in range(2)] == [0, 1]
    assert main(["history", table_path], spark) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["folders"] == [
        f"file:{source_path}"
    ]


def test_cli_reverts_version_and_lists_unused_directories(spark, staff, capsys):
    staff.write(create_df(spark, EMPLOYEE_SCHEMA, ("a", "Anna", 9, "Law")))
    assert main(["revert", staff.name, "emp_id", "2", "salary"], spark) == 0
    assert collect_sorted_rows(staff.read()) == [("a", "Anna", 1, "Law")]
    assert main(["unused", staff.name, "--keep", "2"], spark) == 0
    assert capsys.readouterr().out.splitlines() == staff.version(1).folders


def test_cli_lists_and_runs_built_in_jobs(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "compare_update_modes" in capsys.readouterr().out
    assert (
        main(
            ["job", "compare_update_modes", data_dir, "--output", f"{tmp_path}/out"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9
    assert main(["job", "no_such_job", data_dir], spark) == 1
