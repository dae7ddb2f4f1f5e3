"""Test sketch error bounds and the accuracy of the machine learning jobs on held-out rows."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from rowmend.operators.sketches import distinct_keys_by_period, frequent_keys
from rowmend.plans.learning.lost_ids import (
    link_keyless_updates,
    suggest_employee_matches,
)
from rowmend.plans.learning.missing_salaries import (
    impute_null_salaries,
    impute_salaries,
)
from rowmend.plans.learning.suspicious_salaries import (
    hold_back_suspicious_salaries,
    patch_plausible_salaries,
    score_salary_updates,
    score_suspicious_salaries,
)
from rowmend.plans.reports.dry_runs import approx_salary_quantiles
from rowmend.plans.reports.feed import approx_hot_update_keys, approx_keys_touched
from rowmend.plans.staff.overwrites import patch_wide_table_salaries
from rowmend.plans.workspace import Workspace
from tests.support import database, create_df, collect_sorted_rows, sort_rows


def test_keys_touched_are_within_five_percent(spark, any_data_dir):
    months = database(any_data_dir).sql(
        "SELECT date_trunc('month', received_at)::DATE, list(emp_id) FROM employee_updates GROUP BY 1 ORDER BY 1"
    )
    estimates = sorted(approx_keys_touched(spark, any_data_dir).collect())
    seen_keys = set()
    for row, (month, ids) in zip(estimates, months.fetchall(), strict=True):
        seen_keys |= (month_keys := set(ids) - {None})
        assert (row.feed_month, row.update_rows) == (month, len(ids))
        assert (row.keys_in_month, row.keys_so_far) == pytest.approx(
            (len(month_keys), len(seen_keys)), rel=0.05, abs=2
        )


def test_distinct_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "id % 700000 AS key", "id DIV 500000 AS period"
    )
    estimates = [
        row.keys_so_far
        for row in sorted(distinct_keys_by_period(df, "key", F.col("period")).collect())
    ]
    assert estimates == pytest.approx([500_000, 700_000], rel=0.03)


def test_reports_all_hot_keys_and_no_rare_keys(spark, any_data_dir):
    count_query = (
        "SELECT emp_id, count(*) FROM employee_updates WHERE emp_id NOTNULL GROUP BY 1"
    )
    exact_counts = dict(database(any_data_dir).sql(count_query).fetchall())
    total = sum(exact_counts.values())
    reported = approx_hot_update_keys(spark, any_data_dir).collect()
    assert {row.emp_id for row in reported} >= {
        key for key, count in exact_counts.items() if count >= total / 100
    }
    for row in reported:
        assert row.total_rows == total
        assert (
            exact_counts[row.emp_id]
            >= total / 200
            >= abs(row.approx_rows - exact_counts[row.emp_id])
        )


def test_finds_keys_at_frequency_threshold_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 100 < 3 THEN -1 - id % 100 WHEN id % 250 = 7 THEN -9 ELSE id END AS key"
    reported = frequent_keys(
        spark.range(1_000_000).selectExpr(key_expr), "key", 0.01
    ).collect()
    counts = {row.key: row.approx_rows for row in reported}
    assert counts == pytest.approx({-1: 10_000, -2: 10_000, -3: 10_000}, abs=2_500)


def test_salary_quantiles_are_within_rank_error_bound(spark, any_data_dir):
    departments = database(any_data_dir).sql("""
        SELECT t.department, list(t.salary), list(coalesce(u.salary, t.salary))
        FROM employees t LEFT JOIN (
            SELECT DISTINCT ON (emp_id) * FROM employee_updates WHERE salary NOTNULL
            ORDER BY emp_id, changed_at DESC NULLS LAST, update_id DESC
        ) u USING (emp_id)
        GROUP BY 1
        """)
    salaries = {}
    for department, before, after in departments.fetchall():
        salaries |= {
            (department, "before"): sorted(before),
            (department, "after"): sorted(after),
        }
    for department, stage, count, *quantiles in approx_salary_quantiles(
        spark, any_data_dir
    ).collect():
        sorted_salaries = salaries.pop((department, stage))
        assert count == len(sorted_salaries)
        for fraction, quantile in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            allowed = [
                salary
                for rank, salary in enumerate(sorted_salaries, 1)
                if abs(rank - fraction * count) <= count / 100 + 1
            ]
            assert quantile in allowed
    assert not salaries


def test_predicts_positive_salary_for_every_record_and_imputes_only_nulls(
    spark, any_data_dir
):
    stored_salaries = dict(
        database(any_data_dir)
        .sql("SELECT record_id, salary FROM employee_master")
        .fetchall()
    )
    for row in impute_null_salaries(spark, any_data_dir).collect():
        salary = stored_salaries.pop(row.record_id)
        assert row.predicted_salary > 0
        assert (row.salary, row.imputed) == (
            (row.predicted_salary, True) if salary is None else (salary, False)
        )
        assert row.held_out is False or salary > 0
    assert not stored_salaries


def test_imputation_beats_median_baseline_on_held_out_records_without_leakage(
    spark, data_dir
):
    result_df = impute_null_salaries(spark, data_dir)
    labeled = result_df.where("NOT imputed AND salary > 0").collect()
    held_out = [row for row in labeled if row.held_out]
    baseline = median(row.salary for row in labeled if not row.held_out)
    assert 0.15 <= len(held_out) / len(labeled) <= 0.25
    error = median(abs(row.salary - row.predicted_salary) for row in held_out)
    assert error < 0.3 * median(abs(row.salary - baseline) for row in held_out)

    is_held_out = F.col("record_id").isin([row.record_id for row in held_out])
    altered_df = Workspace(spark, data_dir).read("employee_master")
    altered_df = altered_df.withColumn(
        "salary", F.when(is_held_out, 1).otherwise(F.col("salary"))
    )
    assert collect_sorted_rows(
        impute_salaries(altered_df).drop("salary")
    ) == collect_sorted_rows(result_df.drop("salary"))


def test_imputation_handles_high_cardinality_departments(spark):
    records_df = spark.range(40_000).selectExpr(
        "id AS record_id",
        "CAST(id % 5000 AS STRING) AS department",
        "CAST(30000 + pmod(hash(department), 90000) AS INT) AS salary",
        "int(NULL) AS grade",
        "double(NULL) AS fte",
        "date(NULL) AS hire_date",
        *[f"'same' AS {name}" for name in ("job_family", "site")],
    )
    error_ratio_df = (
        impute_salaries(records_df)
        .where("held_out")
        .selectExpr(
            "median(abs(salary - predicted_salary)) / median(abs(salary - 75000))"
        )
    )
    assert error_ratio_df.first()[0] < 0.1


def test_imputation_is_robust_to_tenfold_salary_outliers(spark):
    records_df = spark.range(600).selectExpr(
        "id AS record_id",
        "CAST(id % 4 AS INT) AS grade",
        "CAST(1000 * (grade + 1) * IF(id % 11 = 0, 10, 1) AS INT) AS salary",
        *[f"'same' AS {name}" for name in ("job_family", "site", "department")],
        "1d AS fte",
        "DATE '2020-01-01' AS hire_date",
    )
    inaccurate_df = impute_salaries(records_df).where(
        "abs(predicted_salary / (1000 * (record_id % 4 + 1)) - 1) > 0.02"
    )
    assert inaccurate_df.isEmpty()


@pytest.mark.parametrize(
    "salaries",
    [[None], [0, None], [500, None], [500, 500, 500, 500, None], [1, 9, 1, 9, None]],
)
def test_imputation_handles_degenerate_training_data(spark, salaries):
    schema = "record_id int, salary int, job_family string, grade int, fte double, site string, department string"
    records_df = create_df(
        spark,
        f"{schema}, hire_date date",
        *[(*row, *[None] * 6) for row in enumerate(salaries)],
    )
    assert impute_salaries(records_df).where("predicted_salary > 0").count() == len(
        salaries
    )


def test_every_distinct_salary_update_gets_a_score(spark, any_data_dir):
    labels = database(any_data_dir).sql(
        "SELECT update_id, audit_wrong FROM employee_updates WHERE salary NOTNULL"
    )
    expected = dict(labels.fetchall())
    for row in score_suspicious_salaries(spark, any_data_dir).collect():
        assert row.audit_wrong == expected.pop(row.update_id)
        assert 0 <= row.score <= 1
        assert row.held_out is False or row.audit_wrong is not None
    assert not expected


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_scores_have_high_roc_auc_on_held_out_updates(spark, data_root, sample):
    result_df = score_suspicious_salaries(spark, str(data_root / sample))
    audited = result_df.where("audit_wrong IS NOT NULL").toArrow().to_pandas()
    assert 0.15 <= audited.held_out.mean() <= 0.25
    held_out = audited[audited.held_out]
    n_pos = held_out.audit_wrong.sum()
    n_neg = (~held_out.audit_wrong).sum()
    roc_auc = (
        held_out.score.rank()[held_out.audit_wrong].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc > 0.9


def test_scores_do_not_depend_on_held_out_labels(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    updates_df = workspace.read("employee_updates")
    records_df = workspace.read("employee_master")
    result_df = score_salary_updates(updates_df, records_df)
    is_held_out = F.col("update_id").isin(
        [row.update_id for row in result_df.where("held_out").collect()]
    )
    flipped_df = score_salary_updates(
        updates_df.withColumn("audit_wrong", F.col("audit_wrong") != is_held_out),
        records_df,
    )
    assert collect_sorted_rows(flipped_df.drop("audit_wrong")) == collect_sorted_rows(
        result_df.drop("audit_wrong")
    )


def test_quarantines_suspicious_salaries_and_applies_latest_remaining_update(
    spark, any_data_dir
):
    workspace = Workspace(spark, any_data_dir)
    master = workspace.working_copy("employee_master")
    quarantine = workspace.table("held_back")
    patch_plausible_salaries(
        master, workspace.read("employee_updates"), quarantine, workspace.staging
    )
    suspicious = dict(quarantine.read().select("update_id", "score").collect())
    assert len(suspicious) == quarantine.read().where("score >= 0.5").count()

    db = database(any_data_dir)
    updates = db.sql(
        "SELECT update_id, emp_id, salary FROM employee_updates ORDER BY changed_at NULLS FIRST, 1"
    )
    latest = {
        key: salary
        for update_id, key, salary in updates.fetchall()
        if None not in (key, salary) and update_id not in suspicious
    }
    records = db.sql("SELECT record_id, emp_id, salary FROM employee_master").fetchall()
    expected = [
        (record_id, latest.get(key, stored_salary))
        for record_id, key, stored_salary in records
    ]
    assert collect_sorted_rows(
        master.read().select("record_id", "salary")
    ) == sort_rows(expected)


def test_quarantine_blocks_most_extreme_salary_changes(spark, data_dir):
    original_df = (
        Workspace(spark, data_dir)
        .read("employee_master")
        .selectExpr("record_id", "salary AS old")
    )
    with_quarantine_df, without_quarantine_df = [
        job(spark, data_dir)
        .join(original_df, "record_id")
        .where("old > 0 AND salary NOT BETWEEN old / 5 AND old * 5")
        for job in (hold_back_suspicious_salaries, patch_wide_table_salaries)
    ]
    assert with_quarantine_df.count() < without_quarantine_df.count() / 4


def test_every_unmatched_update_gets_one_linkage_result(spark, any_data_dir):
    unmatched_ids = database(any_data_dir).sql(
        "SELECT DISTINCT update_id FROM employee_updates ANTI JOIN employee_master USING (emp_id) ORDER BY 1"
    )
    assert (
        sorted(link_keyless_updates(spark, any_data_dir).select("update_id").collect())
        == unmatched_ids.fetchall()
    )


def test_fuzzy_matching_tolerates_misspellings_and_rejects_weak_or_ambiguous_matches(
    spark,
):
    schema = "emp_id string, name string, salary int, department string"
    people = [
        ("E1", "Zoë Halloran", 500, "Law"),
        ("E2", "Omar Brandt", 900, "Law"),
        ("E3", "Omar Brandt", 300, "Ops"),
    ]
    cases = {
        (" e2", None, None, None): ("suggested", "E2"),
        (None, "HALLORAN,  zoe", None, None): ("suggested", "E1"),
        ("X", "Zoe Haloren", None, None): ("suggested", "E1"),
        ("X", "Zoe Married", 510, "law"): ("suggested", "E1"),
        (None, "Omar Brandt", None, "Ops"): ("suggested", "E3"),
        (None, "Omar Brandt", None, None): ("ambiguous", None),
        (None, "", 0, "Law"): ("no_match", None),
    }
    records_df = create_df(
        spark,
        f"record_id int, {schema}",
        *[(n, *person) for n, person in enumerate(people)],
    )
    updates_df = create_df(
        spark,
        f"update_id int, {schema}",
        *[(n, *case) for n, case in enumerate(cases)],
        (99, *people[0]),
    )
    result_df = (
        suggest_employee_matches(updates_df, records_df)
        .orderBy("update_id")
        .select("status", "suggested_emp_id")
    )
    assert [tuple(row) for row in result_df.collect()] == list(cases.values())


def test_recovers_masked_ids_with_high_precision_and_recall(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    records_df = workspace.read("employee_master")
    matched_df = (
        workspace.read("employee_updates")
        .join(records_df, "emp_id", "left_semi")
        .distinct()
    )
    suggestions_df = suggest_employee_matches(
        matched_df.withColumn("emp_id", F.lit(None).cast("string")), records_df
    ).drop("emp_id")
    precision, recall_with_name = (
        suggestions_df.join(matched_df, "update_id")
        .selectExpr(
            "count_if(suggested_emp_id = emp_id) / count(suggested_emp_id)",
            "count_if(suggested_emp_id = emp_id AND name IS NOT NULL) / count(name)",
        )
        .first()
    )
    assert precision > 0.98
    assert recall_with_name > 0.8
