"""Helpers for building SQL expressions: identifier quoting, literals and null/NaN handling."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for APIs that don't accept SQL text, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def quote(name: str) -> str:
    """Quote a column name that may contain spaces, dots, line breaks or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python constant, or a sequence of constants, as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to "${name}" even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
            + "'"
        )
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"array({', '.join(map(literal, value))})"


def is_in(value: str, constants) -> str:
    """Check whether ``value`` is one of the given Python constants."""
    return f"{value} IN ({', '.join(map(literal, constants))})"


def nan_to_null(number: str) -> str:
    """Cast to double and replace NaN with null, so that aggregates skip it."""
    return f"nanvl(double({number}), NULL)"


def is_present(number: str) -> str:
    """Check that a number is neither null nor NaN."""
    return f"({number} IS NOT NULL AND NOT isnan({number}))"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so that it is evaluated once per row.

    Predicate pushdown inlines a plain projection into every filter that references it, which would
    parse a document once per condition. A generator acts as an optimization barrier.
    """
    return f"explode(array({expression}))"
