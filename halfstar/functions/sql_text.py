"""Spark SQL string builders for expressions generated once per model in a parameter grid."""

from collections.abc import Iterable, Mapping


class CommonSubexpressions:
    """Assigns column aliases to SQL expressions so that duplicates are computed only once."""

    def __init__(self, prefix: str):
        self._prefix = prefix
        self._names: dict[str, str] = {}

    def add(self, sql: str) -> str:
        """Register an expression and return its column alias."""
        return self._names.setdefault(sql, f"{self._prefix}_{len(self._names)}")

    def add_sum(self, sql: str) -> str:
        """Register the sum of an expression and return its column alias."""
        return self.add(f"sum({sql})")

    def names(self) -> list[str]:
        """Return the aliases of all registered expressions."""
        return list(self._names.values())

    def definitions(self) -> list[str]:
        """Return the select list that computes all registered expressions."""
        return [f"{sql} AS {alias}" for sql, alias in self._names.items()]


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double without loss of precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"DOUBLE('{float(value)!r}')"


def sql_literal(value: int | float | str) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return sql_double(value) if isinstance(value, float) else str(value)


def sql_case(column: str, cases: Mapping[int, str]) -> str:
    """Build a CASE expression that maps column values to expressions, defaulting to null."""
    branches = " ".join(f"WHEN {key} THEN {value}" for key, value in cases.items())
    return f"CASE {column} {branches} END"


def sql_explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that unpivots a wide row into ``rows``, each mapping aliases to SQL."""
    structs = (
        ", ".join(f"{sql} AS {alias}" for alias, sql in row.items()) for row in rows
    )
    return "inline(array(" + ", ".join(f"struct({fields})" for fields in structs) + "))"
