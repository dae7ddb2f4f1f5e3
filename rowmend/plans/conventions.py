"""Keys, sort orders and schemas shared by all staff and payroll jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.operators.rule import OnDuplicate, UpdateRule

EMPLOYEE_KEY = ("emp_id",)
EMPLOYEE_VALUES = ("name", "salary", "department")
PAYROLL_KEY = ("emp_id", "pay_period", "pay_code")
PAYROLL_VALUES = ("amount", "hours_worked", "booking", "pay_tags", "memo")

RECORD_SUMMARY_COLUMNS = ("record_id", *EMPLOYEE_KEY, *EMPLOYEE_VALUES)
"""The columns of the wide employee table that are relevant to the change feed."""

# Order changes by event time rather than arrival time, with the id as a tiebreaker.
FEED_ORDER = ("changed_at", "update_id")
CORRECTION_ORDER = ("corrected_at", "correction_id")

LATEST_CHANGE_RULE = UpdateRule(
    EMPLOYEE_KEY, EMPLOYEE_VALUES, on_duplicate=OnDuplicate.LATEST, order_by=FEED_ORDER
)
LATEST_SALARY_RULE = UpdateRule(
    EMPLOYEE_KEY, ["salary"], on_duplicate=OnDuplicate.LATEST, order_by=FEED_ORDER
)
LATEST_CORRECTION_RULE = UpdateRule(
    PAYROLL_KEY,
    PAYROLL_VALUES,
    on_duplicate=OnDuplicate.LATEST,
    order_by=CORRECTION_ORDER,
)
LATEST_AMOUNT_RULE = UpdateRule(
    PAYROLL_KEY, ["amount"], on_duplicate=OnDuplicate.LATEST, order_by=CORRECTION_ORDER
)

NON_CONFLICTING_SALARY_RULE = UpdateRule(
    EMPLOYEE_KEY, ["salary"], on_duplicate=OnDuplicate.WITHHOLD
)
"""For salary lists that have no ordering column to identify the latest row."""


def _build_non_nullable_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type, nullable=False)
    return schema


EMPLOYEE_SCHEMA = _build_non_nullable_schema(
    emp_id="string", name="string", salary="integer", department="string"
)
SALARY_LIST_SCHEMA = _build_non_nullable_schema(emp_id="string", salary="integer")


def filter_salary_updates(feed: DataFrame) -> DataFrame:
    """Keep updates with a non-null salary, so that a later name-only change cannot supersede a salary change."""
    return feed.filter(F.col("salary").isNotNull())
