"""Tests that each built-in job with an equivalent SQL query matches DuckDB's result for that query."""

import pytest
from rowmend.plans.registry import load_equivalent_sql, discover_jobs
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_equivalent_sql(job)
}

OTHER_OVERWRITES = [
    "check_before_publish",
    "concurrent_updates_one_table",
    "diff_table_versions",
    "fill_wide_table_salaries",
    "incremental_patch_runs",
    "patch_across_datasets",
    "patch_from_csv_files",
    "patch_from_view",
    "patch_pay_totals_from_payroll",
    "patch_wide_table_salaries",
    "refuse_duplicate_keys",
    "replace_on_one_key",
    "restart_interrupted_overwrite",
    "revert_earlier_update",
    "rollback_last_update",
    "run_configured_updates",
    "stream_fill_null_salaries",
    "stream_replace_payroll",
    "update_employee_data",
    "update_remote_warehouse_table",
    "update_run_report",
    "update_salaries_with_preview",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, any_data_dir, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, any_data_dir), load_equivalent_sql(job), any_data_dir)
