"""Column name quoting and resolution that safely handles dots, spaces, keywords and case differences."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.errors import SchemaMismatchError


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str, *fields: str) -> Column:
    """Return the column with this literal name, or one of its nested fields."""
    return F.expr(".".join(quote_identifiers([name, *fields])))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


class ColumnNameResolver:
    """Resolves column names against a DataFrame, respecting the session's case sensitivity setting."""

    def __init__(self, df: DataFrame, role: str):
        self._role = role
        self._exact = (
            df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
        )
        self._spellings: dict[str, list[str]] = {}
        for name in df.columns:
            self._spellings.setdefault(self._folded(name), []).append(name)

    def __contains__(self, name: str) -> bool:
        return self._folded(name) in self._spellings

    def of(self, name: str) -> str:
        return self.of_all([name])[0]

    def of_all(self, names: Sequence[str]) -> list[str]:
        """Return each name as it appears in the schema. Raise ``SchemaMismatchError`` if missing or ambiguous."""
        if missing := [name for name in names if name not in self]:
            raise SchemaMismatchError(
                f"the {self._role} has no column {', '.join(quote_identifiers(missing))}"
            )
        matches_per_name = [self._spellings[self._folded(name)] for name in names]
        for matches in matches_per_name:
            if len(matches) > 1:
                raise SchemaMismatchError(
                    f"the {self._role} has several columns named {quote_identifier(matches[0])}"
                )
        return [matches[0] for matches in matches_per_name]

    def _folded(self, name: str) -> str:
        return name if self._exact else name.lower()
