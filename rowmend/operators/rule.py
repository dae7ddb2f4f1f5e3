"""Update rules, defined independently of the tables they are applied to."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum


class Mode(StrEnum):
    """How to choose between the target value and the update value for a matched row."""

    PATCH = "patch"
    """Use the update value unless it is null."""
    FILL_NULL = "fill_null"
    """Use the update value only where the target value is null."""
    REPLACE = "replace"
    """Use the update value, even if it is null."""


class OnDuplicate(StrEnum):
    """How to handle update rows with duplicate keys."""

    ERROR = "error"
    """Raise an error that reports the duplicate key."""
    LATEST = "latest"
    """Keep the entire latest row according to ``order_by``."""
    LATEST_PER_COLUMN = "latest_per_column"
    """Keep each column's latest value. A null applies only in replace mode when ``field_mask`` lists the column."""
    WITHHOLD = "withhold"
    """Update a key only if all of its rows agree, and skip keys with conflicting rows."""
    FAN_OUT = "fan_out"
    """Emit one copy of the target row per matching update row."""
    ASSUME_UNIQUE = "assume_unique"
    """Skip the uniqueness check. The caller guarantees unique keys, for example after a ``groupBy``."""


@dataclass(frozen=True)
class UpdateRule:
    """Configuration for a keyed update. Rows are never inserted or deleted, and null keys never match.

    Attributes:
        keys: the join key columns.
        columns: the columns to update. Defaults to every non-key column of the target in replace
            mode, and to every non-key column present in the updates in the other modes.
        mode: the default mode for columns not listed in ``column_modes``.
        on_duplicate: the policy for duplicate update keys.
        order_by: the update columns that determine which row is latest, most significant first.
        column_modes: per-column overrides of ``mode``.
        field_mask: an array column listing the columns that each update row sets, using the target's
            exact column names. Unlisted columns are unchanged, so a replace can set one column to
            null while preserving another.
    """

    keys: Sequence[str]
    columns: Sequence[str] | None = None
    mode: Mode = Mode.PATCH
    on_duplicate: OnDuplicate = OnDuplicate.ERROR
    order_by: Sequence[str] = ()
    column_modes: Mapping[str, Mode] = field(default_factory=dict)
    field_mask: str | None = None

    def __post_init__(self):
        normalized = {
            "keys": _as_name_tuple(self.keys),
            "columns": None if self.columns is None else _as_name_tuple(self.columns),
            "mode": Mode(self.mode),
            "on_duplicate": OnDuplicate(self.on_duplicate),
            "order_by": _as_name_tuple(self.order_by),
            "column_modes": {
                name: Mode(mode) for name, mode in self.column_modes.items()
            },
        }
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        if not self.keys:
            raise ValueError("an update needs at least one key column")
        if self.is_ordered != bool(self.order_by):
            raise ValueError(
                "order_by goes with on_duplicate 'latest' or 'latest_per_column': give both or neither"
            )

    @property
    def is_ordered(self) -> bool:
        return self.on_duplicate in (OnDuplicate.LATEST, OnDuplicate.LATEST_PER_COLUMN)

    @property
    def multiplies_rows(self) -> bool:
        return self.on_duplicate is OnDuplicate.FAN_OUT

    @property
    def only_fills(self) -> bool:
        """Whether rows with no nulls in the updated columns are guaranteed to remain unchanged."""
        modes = {
            self.column_modes.get(name, self.mode) for name in self.columns or [None]
        }
        return (
            modes | set(self.column_modes.values()) == {Mode.FILL_NULL}
            and not self.multiplies_rows
        )

    def for_winners(self) -> "UpdateRule":
        """Return the rule to use once the duplicate key policy has been applied to the updates."""
        return (
            self
            if self.multiplies_rows
            else replace(self, on_duplicate=OnDuplicate.ASSUME_UNIQUE, order_by=())
        )


def _as_name_tuple(names: str | Sequence[str]) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)
