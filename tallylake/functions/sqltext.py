"""Safe quoting for generated SQL: stored rules, views and table definitions."""

from collections.abc import Iterable


def literal(value: str | int | float) -> str:
    """Format `value` as a Spark SQL literal. `$` is escaped because Spark substitutes `${...}`."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format `values` as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier, so that spaces, dots and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"
