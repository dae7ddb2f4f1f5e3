"""Tests for catalog tables, connectors, inline rows and the shared folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from rowmend import (
    UpdateRule,
    inline_rows,
    open_table,
    patch_table,
    replace_in_table,
    update_table,
)
from rowmend.errors import SchemaMismatchError, TableError
from rowmend.plans.conventions import SALARY_LIST_SCHEMA
from rowmend.plans.operations.warehouse import patch_cloud_employees
from rowmend.plans.staff.overwrites import apply_raises
from rowmend.sources.external import OVERWRITE_MODE_SETTING
from rowmend.sources.folders import shared_folder
from tests.support import create_df, collect_sorted_rows, settings

SCHEMA = "emp_id string, salary int"


@pytest.fixture
def dataset(spark, tmp_path):
    spark.sql("CREATE DATABASE hr LOCATION {folder}", folder=str(tmp_path / "hr"))
    df = create_df(
        spark, f"site string, {SCHEMA}", ("north", "a", 1), ("south", "b", 2)
    )
    df.write.saveAsTable("hr.employees", partitionBy="site")
    yield "hr"
    spark.sql("DROP DATABASE hr CASCADE")


def test_catalog_table_overwrite_preserves_table_definition(spark, dataset, tmp_path):
    apply_raises(spark, dataset, [("a", 5), ("nobody", 9)], str(tmp_path / "staging"))
    assert collect_sorted_rows(spark.table("hr.employees")) == [
        ("a", 5, "north"),
        ("b", 2, "south"),
    ]
    assert [
        column.name
        for column in spark.catalog.listColumns("hr.employees")
        if column.isPartition
    ] == ["site"]
    assert not list((tmp_path / "staging").iterdir())


def test_failed_update_preserves_catalog_table_rows(spark, dataset):
    with pytest.raises(Exception, match="cannot hold"):
        patch_table(
            "hr.employees",
            spark.range(1).selectExpr("'a' AS emp_id", "id + 0.5 AS salary"),
            "emp_id",
        )
    assert spark.table("hr.employees").count() == 2


def test_failed_load_retains_staged_data_and_logs_its_path(
    spark, dataset, tmp_path, caplog
):
    spark.sql("CREATE VIEW hr.unwritable AS SELECT emp_id, salary FROM hr.employees")
    with pytest.raises(AnalysisException):
        patch_table(
            "hr.unwritable",
            create_df(spark, SCHEMA, ("a", 5)),
            "emp_id",
            str(tmp_path / "staging"),
        )
    (staged_path,) = map(str, (tmp_path / "staging").iterdir())
    assert staged_path in caplog.text
    assert collect_sorted_rows(spark.read.parquet(staged_path)) == [("a", 5), ("b", 2)]


def test_varchar_overflow_is_rejected_before_write(spark, dataset):
    spark.sql("CREATE TABLE hr.sites (id INT, code VARCHAR(3)) USING parquet")
    spark.sql("INSERT INTO hr.sites VALUES (1, 'old')")
    patch_table("hr.sites", create_df(spark, "id int, code string", (1, "née")), "id")
    with pytest.raises(Exception, match="varchar") as exc_info:
        patch_table(
            "hr.sites", create_df(spark, "id int, code string", (1, "long")), "id"
        )
    assert collect_sorted_rows(spark.table("hr.sites")) == [(1, "née")]
    assert "column `code` cannot hold" in str(exc_info.value)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_moving_last_row_out_of_partition_does_not_duplicate_it(spark, dataset, mode):
    with settings(spark, {OVERWRITE_MODE_SETTING: mode}):
        for site in (None, "it's a/b=c", "south"):
            replace_in_table(
                "hr.employees",
                create_df(spark, f"{SCHEMA}, site string", ("a", 5, site)),
                "emp_id",
            )
            assert collect_sorted_rows(spark.table("hr.employees")) == [
                ("a", 5, site),
                ("b", 2, "south"),
            ]
    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS hr.employees")) == [
        ("site=south",)
    ]


@pytest.mark.parametrize(
    "layout", ["", "PARTITIONED BY (site)", "CLUSTERED BY (emp_id) INTO 2 BUCKETS"]
)
class TestCatalogTableOfPlainFiles:
    @pytest.fixture
    def table(self, spark, dataset, layout):
        spark.sql(
            f"CREATE TABLE hr.staff USING parquet {layout} AS SELECT * FROM hr.employees"
        )
        return open_table(spark, "hr.staff")

    def test_preserves_rows_when_final_load_fails(self, spark, table, tmp_path):
        def corrupt_staged_files(old, staged):
            for path in (tmp_path / "staging").rglob("*.parquet"):
                path.write_bytes(b"spoilt for the test")

        update_args = (create_df(spark, SCHEMA, ("a", 5)), UpdateRule("emp_id"))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            update_table(
                table,
                *update_args,
                str(tmp_path / "staging"),
                check=corrupt_staged_files,
            )
        assert collect_sorted_rows(table.read()) == [
            ("a", 1, "north"),
            ("b", 2, "south"),
        ]
        assert sorted(path.name for path in (tmp_path / "hr").iterdir()) == [
            "employees",
            "staff",
        ]

    def test_retries_update_after_concurrent_write(self, spark, table, layout):
        concurrent_writes = [
            lambda: spark.sql("INSERT INTO hr.staff VALUES ('c', 3, 'west')"),
            lambda: patch_table(table, create_df(spark, SCHEMA, ("b", 7)), "emp_id"),
        ]
        update_args = (create_df(spark, SCHEMA, ("a", 5)), UpdateRule("emp_id"))
        update_table(
            table,
            *update_args,
            check=lambda old, staged: concurrent_writes and concurrent_writes.pop()(),
        )
        assert collect_sorted_rows(table.read()) == [
            ("a", 5, "north"),
            ("b", 7, "south"),
            ("c", 3, "west"),
        ]
        assert layout in spark.sql("SHOW CREATE TABLE hr.staff").first()[0].replace(
            "\n", " "
        )


def test_catalog_table_rejects_empty_string_in_partition_column(spark, dataset):
    with pytest.raises(TableError, match="`site` cannot hold empty text"):
        patch_table(
            "hr.employees",
            create_df(spark, "emp_id string, site string", ("a", "")),
            "emp_id",
        )
    assert collect_sorted_rows(spark.table("hr.employees")) == [
        ("a", 1, "north"),
        ("b", 2, "south"),
    ]


def test_file_sources_are_read_only(spark, tmp_path):
    (tmp_path / "pay.csv").write_text("emp_id;salary\na;5\n")
    options = {"path": str(tmp_path / "pay.csv"), "header": "true", "sep": ";"}
    updates_df = open_table(spark, {"format": "csv", "options": options}).read()
    assert collect_sorted_rows(updates_df) == [("a", "5")]
    updates_df.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(TableError, match="plain files"):
        patch_table(str(tmp_path / "plain"), updates_df, "emp_id")


def test_warehouse_connector_receives_same_read_and_write_options(spark, tmp_path):
    """Use a fake connector that returns fixed rows and records read and write requests."""
    output_dir = str(tmp_path)
    employee_schema = "emp_id string, name string, salary int, department string"
    fake_tables = {
        "p.d.employees": (
            employee_schema,
            [("a", "Ilse", 1, "Law"), ("b", "Omar", 2, "Ops")],
        ),
        "other.feeds.changes": (
            f"{employee_schema}, changed_at int, update_id int",
            [("a", None, 5, None, 1, 1)],
        ),
    }

    class FakeReader(DataSourceReader):
        def __init__(self, options):
            self.table = options["table"]
            Path(output_dir, f"read {self.table}").write_text(json.dumps(dict(options)))

        def read(self, partition):
            yield from fake_tables[self.table][1]

    class FakeWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.request = {"options": dict(options), "overwrite": overwrite}

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = [list(row) for row in rows]
            return message

        def commit(self, messages):
            rows = sorted(row for message in messages for row in message.rows)
            Path(output_dir, "written").write_text(
                json.dumps(self.request | {"rows": rows})
            )

    class FakeConnector(DataSource):
        @classmethod
        def name(cls):
            return "bigquery"

        def schema(self):
            return fake_tables[self.options["table"]][0]

        def reader(self, schema):
            return FakeReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options, overwrite)

    spark.dataSource.register(FakeConnector)
    report = patch_cloud_employees(
        spark, *fake_tables, "bucket", "views", f"{output_dir}/staging"
    )
    assert report.changed_rows == 1

    def load_request(filename):
        return json.loads(Path(output_dir, filename).read_text())

    expected_options = {"table": "p.d.employees", "temporarygcsbucket": "bucket"}
    expected_rows = [["a", "Ilse", 5, "Law"], ["b", "Omar", 2, "Ops"]]
    assert load_request("read p.d.employees") == expected_options
    assert load_request("written") == {
        "options": expected_options,
        "overwrite": True,
        "rows": expected_rows,
    }
    assert load_request("read other.feeds.changes").items() >= {
        ("viewsenabled", "true"),
        ("materializationdataset", "views"),
    }


def test_inline_rows_infer_types_when_given_only_column_names(spark):
    assert inline_rows(spark, [("a", 1), ("b", None)], ["k", "v"]).dtypes == [
        ("k", "string"),
        ("v", "bigint"),
    ]


def test_empty_inline_rows_preserve_schema(spark):
    assert inline_rows(spark, [], SALARY_LIST_SCHEMA).schema == SALARY_LIST_SCHEMA


@pytest.mark.parametrize(
    "row",
    [("a", None), ("a", 2**31), ("a", 2**70), ("a", "5"), ("a", 5.5), (5, 5), ("a",)],
)
def test_inline_rows_are_validated_against_explicit_schema(spark, row):
    with pytest.raises(SchemaMismatchError):
        inline_rows(spark, [row], SALARY_LIST_SCHEMA)


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
