"""Numeric conversions that return null on invalid input instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.binding import bind

BYTES_PER_GB = 1024**3

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < math.inf, number)


def valid_size_or_null(number: Column) -> Column:
    """Return ``number`` if it is finite and non-negative, otherwise null."""
    return F.when((number >= 0) & (number < math.inf), number)


def is_decimal(text: Column | str) -> Column:
    """Check whether ``text`` is a finite double. Allows a sign, exponent and surrounding spaces."""
    is_finite_sql = "abs(double(text)) < double('Infinity')"
    return bind(text, f"text -> text RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite_sql}")


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer. Allows a sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def gb_to_bytes(text: Column) -> Column:
    """Parse ``text`` as a size in gigabytes and convert it to bytes."""
    return finite_or_null(text.try_cast("double") * BYTES_PER_GB)


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` half up to exact decimal cents, so that sums don't depend on row order."""
    return amount.try_cast("decimal(18,2)")
