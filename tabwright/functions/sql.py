"""SQL fragment builders for wide projections.

Every operation on a ``Column`` object makes several calls into the JVM, so a projection over
dozens of columns is planned about ten times faster from SQL text. Always escape column names with
:func:`name` and values with :func:`literal` before interpolating them into SQL.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from numbers import Integral

# The dollar sign is escaped because Spark would substitute ${...} even inside a string literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def name(column: str) -> str:
    """Quote a column name."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal, escaping strings and preserving numeric precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    if isinstance(value, Integral):
        return str(value)
    number = float(value)
    return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"


def array(values: Iterable[str | float | None]) -> str:
    """Format values as a SQL array."""
    return f"array({', '.join(map(literal, values))})"


def number(column: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({name(column)}), NULL)"


def fill_null(expression: str, value: str | float | None) -> str:
    """Return SQL that fills nulls with ``value``, or the expression as is if ``value`` is None."""
    return expression if value is None else f"coalesce({expression}, {literal(value)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is 0 or an operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def weighted_sum(
    expressions: Sequence[str], weights: Sequence[float], bias: float = 0.0
) -> str:
    """Return SQL for the weighted sum plus the bias. The sum is null if any expression is null."""
    products = [
        f"{expression} * {literal(float(weight))}"
        for expression, weight in zip(expressions, weights, strict=True)
    ]
    return total([*products, literal(float(bias))])


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, because a long flat sum overflows the analyzer's stack."""
    if len(terms) <= 16:
        return f"({' + '.join(terms)})"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"
