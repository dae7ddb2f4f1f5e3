"""Tests for keyed updates: modes, join keys, duplicate keys, column resolution and type casting."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rowmend import (
    Mode,
    UpdateRule,
    apply_update,
    apply_update_sql,
    fill_null,
    inline_rows,
    patch,
    replace,
)
from rowmend.errors import DuplicateKeyError, SchemaMismatchError
from rowmend.operators.update import apply_if_newer, derive_patch, match_updates
from rowmend.plans.conventions import EMPLOYEE_SCHEMA, SALARY_LIST_SCHEMA
from tests.support import create_df, collect_sorted_rows, settings, sort_rows

parametrize_update_apis = pytest.mark.parametrize(
    "apply", [apply_update, apply_update_sql]
)


@parametrize_update_apis
@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            Mode.PATCH,
            {
                "unmatched": 1,
                "both": 9,
                "gap": 9,
                "silent": 1,
                "neither": None,
                None: 1,
            },
        ),
        (
            Mode.FILL_NULL,
            {
                "unmatched": 1,
                "both": 1,
                "gap": 9,
                "silent": 1,
                "neither": None,
                None: 1,
            },
        ),
        (
            Mode.REPLACE,
            {
                "unmatched": 1,
                "both": 9,
                "gap": 9,
                "silent": None,
                "neither": None,
                None: 1,
            },
        ),
    ],
)
def test_mode_selects_target_or_update_value(spark, apply, mode, expected):
    schema = "k string, v int"
    target_rows = [
        ("unmatched", 1),
        ("both", 1),
        ("gap", None),
        ("silent", 1),
        ("neither", None),
        (None, 1),
    ]
    update_rows = [
        ("both", 9),
        ("gap", 9),
        ("silent", None),
        ("neither", None),
        (None, 9),
        ("new", 9),
    ]
    target = create_df(spark, schema, *target_rows)
    updates = create_df(spark, schema, *update_rows)
    assert collect_sorted_rows(
        apply(target, updates, UpdateRule("k", mode=mode))
    ) == sort_rows(expected.items())


def test_patch_preserves_other_columns_and_nullability(spark):
    employees = create_df(
        spark, EMPLOYEE_SCHEMA, ("E1", "Ilse", 700, "Law"), ("E2", "Omar", 650, "Ops")
    )
    result = patch(
        employees, create_df(spark, SALARY_LIST_SCHEMA, ("E1", 750)), "emp_id"
    )
    assert collect_sorted_rows(result) == [
        ("E1", "Ilse", 750, "Law"),
        ("E2", "Omar", 650, "Ops"),
    ]
    assert result.schema == EMPLOYEE_SCHEMA


def test_patch_preserves_column_comment(spark):
    target = create_df(spark, "k int, v int", (1, 1)).withMetadata(
        "v", {"comment": "yearly, before tax"}
    )
    assert (
        patch(target, create_df(spark, "k int, v int", (1, 2)), "k").schema
        == target.schema
    )


@parametrize_update_apis
def test_composite_key_must_match_on_all_columns(spark, apply):
    target = create_df(
        spark,
        "v string, a int, w int, b int",
        ("old", 1, 5, 1),
        ("old", 1, 5, 2),
        ("old", 1, 5, None),
    )
    updates = create_df(
        spark, "b int, a int, w int, v string", (1, 1, None, "new"), (None, 1, 6, "new")
    )
    result = apply(target, updates, UpdateRule(["b", "a"], mode="replace"))
    assert result.columns == ["v", "a", "w", "b"]
    assert collect_sorted_rows(result) == [
        ("new", 1, None, 1),
        ("old", 1, 5, 2),
        ("old", 1, 5, None),
    ]


def test_patch_preserves_column_order_in_wide_table(spark):
    target = spark.range(3).selectExpr(*[f"id + {i} AS c{i}" for i in range(100)])
    result = patch(target, create_df(spark, "c0 bigint, c40 bigint", (1, -1)), "c0")
    assert result.dtypes == target.dtypes
    assert tuple(result.filter("c0 = 1").first()) == tuple(
        -1 if i == 40 else 1 + i for i in range(100)
    )


@parametrize_update_apis
def test_column_names_with_special_characters_or_keywords_resolve_case_insensitively(
    spark, apply
):
    columns = ["a.b", "Full Name", "group", "t`ick", "_update", "{x}"]
    target = inline_rows(spark, [(1, "old", "old", "old", "kept", "kept")], columns)
    updates = inline_rows(
        spark,
        [("x", "y", "z", 1, 1)],
        ["T`ICK", "GROUP", "full name", "A.B", "sent.at"],
    )
    result = apply(
        target, updates, UpdateRule("a.B", on_duplicate="latest", order_by="SENT.AT")
    )
    assert result.columns == columns
    assert collect_sorted_rows(result) == [(1, "z", "y", "x", "kept", "kept")]


def test_column_resolution_respects_case_sensitive_setting(spark):
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        target = create_df(spark, "k int, v int, V int", (1, 1, 1))
        assert collect_sorted_rows(
            patch(target, create_df(spark, "k int, V int", (1, 2)), "k")
        ) == [(1, 1, 2)]
        with pytest.raises(SchemaMismatchError, match="`K`"):
            patch(target, target, "K")


def test_table_can_be_updated_from_itself(spark):
    target = create_df(spark, "k int, v int", (1, 5), (1, None), (2, None))
    assert collect_sorted_rows(fill_null(target, target.filter("v > 0"), "k")) == [
        (1, 5),
        (1, 5),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("schema", "options", "named"),
    [
        ("k int, bonus int", {}, "target has no column `bonus`"),
        ("v int", {}, "update has no column `k`"),
        ("k int, v int", {"mode": "replace"}, "update has no column `w`"),
        ("k int, v int", {"columns": ["w"]}, "update has no column `w`"),
        (
            "k int, v int",
            {"on_duplicate": "latest", "order_by": "at"},
            "update has no column `at`",
        ),
        ("k int", {}, "no column to change"),
        ("k int, v int, V int", {}, "several columns named `v`"),
        ("k int, v array<int>", {}, "`v` is int and cannot take array<int>"),
        ("k int, v binary", {}, "`v` is int and cannot take binary"),
    ],
)
def test_schema_mismatch_fails_fast_with_descriptive_error(
    spark, schema, options, named
):
    with pytest.raises(SchemaMismatchError, match=named):
        apply_update(
            create_df(spark, "k int, v int, w int"),
            create_df(spark, schema),
            UpdateRule("k", **options),
        )


@pytest.mark.parametrize(
    ("stored_type", "offered_type", "offered", "expected"),
    [
        ("int", "bigint", 7, 7),
        ("int", "string", "-7", -7),
        ("int", "double", 7.0, 7),
        ("string", "int", 7, "7"),
        ("decimal(5,2)", "double", 0.1, Decimal("0.10")),
        ("decimal(5,2)", "string", "1.5", Decimal("1.50")),
        ("decimal(5,2)", "string", "1230e-3", Decimal("1.23")),
        (
            "decimal(38,2)",
            "string",
            "12345678901234567.890",
            Decimal("12345678901234567.89"),
        ),
        ("float", "double", 0.5, 0.5),
        ("float", "string", "0.1", pytest.approx(0.1)),
        ("float", "int", 16_777_216, 16_777_216),
        ("double", "decimal(38,18)", Decimal("0.1"), 0.1),
        ("double", "string", "-0.00", 0),
        ("double", "string", "Infinity", float("inf")),
        ("date", "string", "2025-2-8 00:00:00", date(2025, 2, 8)),
        ("date", "string", "2025-02-28", date(2025, 2, 28)),
        ("array<int>", "array<bigint>", [1, None], [1, None]),
        ("map<int,int>", "map<string,bigint>", {"1": 2}, {1: 2}),
        (
            "struct<a:int,b:int>",
            "struct<B:bigint,a:string>",
            {"B": 2, "a": "1"},
            (1, 2),
        ),
    ],
)
def test_values_and_keys_are_cast_to_target_types(
    spark, stored_type, offered_type, offered, expected
):
    target = create_df(spark, f"k int, v {stored_type}", (1, None))
    result = patch(
        target, create_df(spark, f"k string, v {offered_type}", ("1", offered)), "k"
    )
    assert result.dtypes == target.dtypes
    assert collect_sorted_rows(result) == [(1, expected)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("stored_type", "offered_type", "offered"),
    [
        ("int", "bigint", 2**31),
        ("int", "string", "75k"),
        ("int", "double", 7.5),
        ("int", "double", float("nan")),
        ("decimal(5,2)", "decimal(12,2)", Decimal("1000.00")),
        ("decimal(5,2)", "string", "1.234"),
        ("decimal(38,2)", "string", "12345678901234567.891"),
        ("decimal(5,2)", "string", "1e-3"),
        ("float", "double", 1e300),
        ("float", "int", 16_777_217),
        ("float", "string", "16777217"),
        ("double", "bigint", 2**63 - 1),
        ("double", "string", "1e400"),
        ("double", "string", "1e-400"),
        ("date", "string", "2025-01-02 junk"),
        ("date", "string", "2025-01"),
        ("timestamp", "string", "2025-01-02 03:04:05.1234567"),
        ("date", "timestamp_ntz", datetime(2025, 1, 1, 12)),
        ("array<int>", "array<bigint>", [2**40]),
    ],
)
def test_lossy_or_invalid_cast_fails_with_column_name(
    spark, ansi, stored_type, offered_type, offered
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        target = create_df(spark, f"k int, v {stored_type}", (1, None))
        with pytest.raises(PySparkException, match="column `v` cannot hold"):
            patch(
                target, create_df(spark, f"k int, v {offered_type}", (1, offered)), "k"
            ).collect()


def test_all_null_column_is_compatible_with_any_type(spark):
    target = create_df(spark, "k int, v array<int>", (1, [1]))
    assert collect_sorted_rows(
        replace(target, inline_rows(spark, [(1, None)], ["k", "v"]), "k")
    ) == [(1, None)]


class TestRepeatedKeys:
    @pytest.fixture
    def target(self, spark):
        return create_df(
            spark,
            "k int, v string, w string",
            (1, "v0", "w0"),
            (2, "v0", "w0"),
            (3, "v0", "w0"),
        )

    @pytest.fixture
    def updates(self, spark):
        rows = [
            (1, "undated", "undated", None),
            (1, "v1", "w1", 1),
            (1, "v2", None, 2),
            (2, "v1", None, 1),
        ]
        null_key_rows = [(None, "x", "x", 9), (None, "y", "y", 9)]
        return create_df(
            spark, "k int, v string, w string, at int", *rows, rows[-1], *null_key_rows
        )

    def test_duplicate_keys_are_rejected_by_default(self, target, updates):
        with pytest.raises(DuplicateKeyError, match="'k': 1.* 3 rows"):
            patch(target, updates.drop("at"), "k")

    def test_null_keys_are_not_duplicates(self, target, updates):
        assert collect_sorted_rows(
            patch(target, updates.drop("at").filter("k IS NULL"), "k")
        ) == collect_sorted_rows(target)

    @parametrize_update_apis
    @pytest.mark.parametrize(
        ("policy", "order_by", "first_key", "copies_of_second"),
        [
            ("latest", ["at"], [("v2", "w0")], 1),
            ("latest_per_column", ["at"], [("v2", "w1")], 1),
            ("withhold", [], [("v0", "w0")], 1),
            ("fan_out", [], [("undated", "undated"), ("v1", "w1"), ("v2", "w0")], 2),
        ],
    )
    def test_applies_duplicate_policy(
        self, target, updates, apply, policy, order_by, first_key, copies_of_second
    ):
        result = apply(
            target,
            updates,
            UpdateRule("k", ["v", "w"], on_duplicate=policy, order_by=order_by),
        )
        expected = (
            [(1, *values) for values in first_key]
            + [(2, "v1", "w0")] * copies_of_second
            + [(3, "v0", "w0")]
        )
        assert collect_sorted_rows(result) == expected

    def test_tie_breaking_is_independent_of_input_order(self, spark, target):
        tied_rows = [(1, "a", 1), (1, "b", 1)]
        rule = UpdateRule("k", on_duplicate="latest", order_by="at")
        forward_df, reversed_df = [
            create_df(spark, "k int, v string, at int", *rows)
            for rows in (tied_rows, tied_rows[::-1])
        ]
        assert collect_sorted_rows(
            apply_update(target, forward_df, rule)
        ) == collect_sorted_rows(apply_update(target, reversed_df, rule))

    @pytest.mark.parametrize(
        ("policy", "order_by"),
        [("latest", "at"), ("latest_per_column", "at"), ("withhold", ())],
    )
    def test_map_columns_support_deduplication_and_change_detection(
        self, spark, policy, order_by
    ):
        target = create_df(
            spark, "k int, v map<string,int>", (1, {"a": 1}), (2, {"a": 1, "b": 2})
        )
        update_rows = [(1, {"z": 1}, 1), (1, {"z": 1}, 2), (2, {"b": 2, "a": 1}, 1)]
        updates = create_df(spark, "k int, v map<string,int>, at int", *update_rows)
        matches = match_updates(
            target,
            updates,
            UpdateRule("k", "v", on_duplicate=policy, order_by=order_by),
        )
        result = matches.result({"changed": matches.changed})
        assert collect_sorted_rows(result) == [
            (1, {"z": 1}, True),
            (2, {"a": 1, "b": 2}, False),
        ]


@parametrize_update_apis
@pytest.mark.parametrize(
    ("mode", "policy", "expected"),
    [
        ("replace", "latest", (None, "w0", None)),
        ("replace", "latest_per_column", (None, "w1", None)),
        ("patch", "latest_per_column", ("v1", "w1", None)),
        ("fill_null", "latest", ("v0", "w0", None)),
    ],
)
def test_field_mask_preserves_unlisted_columns(spark, apply, mode, policy, expected):
    schema = "k int, v string, `w's` string, x string"
    target = create_df(spark, schema, (1, "v0", "w0", None), (2, "v0", "w0", None))
    update_rows = [
        (1, "v1", "w1", "x", 1, ["v", "w's"]),
        (1, None, "w2", "x", 2, ["v"]),
        (2, "v1", None, "x", 1, None),
    ]
    updates = create_df(spark, f"{schema}, at int, said array<string>", *update_rows)
    result = apply(
        target,
        updates,
        UpdateRule(
            "k", mode=mode, on_duplicate=policy, order_by="at", field_mask="SAID"
        ),
    )
    assert collect_sorted_rows(result) == [(1, *expected), (2, "v0", "w0", None)]


@pytest.mark.parametrize(
    "fields",
    [
        {"keys": []},
        {"mode": "merge"},
        {"on_duplicate": "latest"},
        {"order_by": "at"},
        {"on_duplicate": "any"},
    ],
)
def test_invalid_rule_is_rejected(fields):
    with pytest.raises(ValueError):
        UpdateRule(**{"keys": "k", **fields})


def test_sql_api_drops_temp_views_and_isolates_calls(spark):
    views_before = spark.catalog.listTables()
    target = create_df(spark, "k int, v int", (1, 0))
    first, second = [
        apply_update_sql(
            target, create_df(spark, "k int, v int", (1, v)), UpdateRule("k")
        )
        for v in (1, 2)
    ]
    assert spark.catalog.listTables() == views_before
    assert (collect_sorted_rows(first), collect_sorted_rows(second)) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_apply_if_newer_skips_stale_updates_and_is_idempotent(spark):
    target = create_df(
        spark,
        "k int, v int, edited int",
        (1, 0, 4),
        (1, 0, 5),
        (1, 0, None),
        (2, 0, None),
    )
    updates = create_df(spark, "k int, v int, at int", (1, 9, 5), (2, 9, None))
    rule = UpdateRule("k", on_duplicate="latest", order_by="at")
    result = apply_if_newer(target, updates, rule, "edited")
    assert collect_sorted_rows(result) == [
        (1, 0, 5, False),
        (1, 9, 5, True),
        (1, 9, 5, True),
        (2, 0, None, False),
    ]
    assert (
        apply_if_newer(result.drop("applied"), updates, rule, "edited")
        .filter("applied")
        .isEmpty()
    )


def test_derived_patch_is_minimal_and_sufficient(spark):
    target = create_df(
        spark, "k int, v int, w int", (1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1)
    )
    source = create_df(spark, "k int, v int, w int", (1, 2, 1), (2, None, 1), (4, 4, 4))
    patch_df = derive_patch(target, source, UpdateRule("k"))
    assert collect_sorted_rows(patch_df) == [(1, 2, None)]
    assert derive_patch(patch(target, patch_df, "k"), source, UpdateRule("k")).isEmpty()
