"""Naming a value inside an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column | str, function: str) -> Column:
    """Apply a SQL lambda such as ``'x -> x * x'`` to a column.

    ``value`` is evaluated once, however often the lambda uses it. The lambda also stays out of
    generated code, where a long one would make the method too large for the JVM to compile.
    """
    return F.get(F.call_function("transform", F.array(value), F.expr(function)), 0)


def bind_sql(value: str, function: str) -> str:
    """:func:`bind` as SQL text, for use inside another lambda."""
    return f"transform(array({value}), {function})[0]"
