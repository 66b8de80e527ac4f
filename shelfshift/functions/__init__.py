"""Builders for row-level Spark SQL expressions.

Each takes column names or Spark SQL fragments and returns a Spark SQL fragment, so expressions compose
freely and all run in generated JVM code. `columns` converts fragments to aliased columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, e.g. `columns(total="sum(units)")`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def struct(**expressions: str) -> str:
    """Build a struct expression with the given fields."""
    return (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in expressions.items())})"
    )


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def total(value: str) -> str:
    """Sum `value`, returning 0 instead of null when there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return f"IF(({denominator}) > 0, ({numerator}) / ({denominator}), 0D)"
