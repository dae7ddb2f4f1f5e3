"""The keyed update as SQL text, for teams that want to read, keep or submit the statement."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rowmend.functions.names import quote_identifier, quote_identifiers, string_literal
from rowmend.operators.lookup import splittable_join_key
from rowmend.operators.prepare import prepare_update
from rowmend.operators.rule import Mode, UpdateRule

_UPDATE_CONDITION_BY_MODE = {
    Mode.PATCH: "offered.{column} IS NOT NULL",
    Mode.FILL_NULL: "stored.{column} IS NULL",
    Mode.REPLACE: "offered.{key} IS NOT NULL",
}


def build_update_sql(
    target: str, updates: str, target_columns: Sequence[str], rule: UpdateRule
) -> str:
    """The SELECT that yields the updated target, over two named relations.

    ``rule`` must come from `bind_rule`, and the relation ``updates`` must already be free of
    unwanted repeated keys.
    """
    outputs = []
    for name, label in zip(target_columns, quote_identifiers(target_columns)):
        value = f"stored.{label}"
        if name in rule.column_modes:
            condition = _UPDATE_CONDITION_BY_MODE[rule.column_modes[name]].format(
                column=label, key=quote_identifier(rule.keys[0])
            )
            if rule.field_mask:
                condition += f" AND array_contains(offered.{quote_identifier(rule.field_mask)}, {string_literal(name)})"
            value = f"CASE WHEN {condition} THEN offered.{label} ELSE {value} END"
        outputs.append(f"{value} AS {label}")
    same_key = " AND ".join(
        f"stored.{key} = {splittable_join_key(f'offered.{key}')}"
        for key in quote_identifiers(rule.keys)
    )
    return "\n".join(
        [
            "SELECT " + ",\n       ".join(outputs),
            f"FROM {target} AS stored",
            f"LEFT JOIN {updates} AS offered ON {same_key}",
        ]
    )


def apply_update_sql(
    target: DataFrame, updates: DataFrame, rule: UpdateRule
) -> DataFrame:
    """The same rows as `apply_update`, submitted as SQL text."""
    prepared, rule = prepare_update(target, updates, rule)
    with named_view(target, "target") as target_name, named_view(
        prepared, "updates"
    ) as updates_name:
        return target.sparkSession.sql(
            build_update_sql(target_name, updates_name, target.columns, rule)
        )


@contextmanager
def named_view(rows: DataFrame, prefix: str) -> Iterator[str]:
    """Offer ``rows`` as a view whose name no other job in the session uses.

    Frames made from the view inside the block stay valid after it.
    """
    name = f"{prefix}_{uuid.uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)
