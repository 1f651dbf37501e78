"""Array expressions, including a parser for brace-delimited database array literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.binding import bind

_ID_PATTERN = r"\s*+(?:[+-]?[0-9]++|(?i:NULL))\s*+"
_ID_LIST_PATTERN = rf"\A\s*+\{{(?:{_ID_PATTERN}(?:,{_ID_PATTERN})*+|\s*+)\}}\s*+\z"


def parse_id_list(text: Column) -> Column:
    """Parse a literal such as ``{1, NULL, 3}`` into an array of 64-bit ids, or null if invalid."""
    tokens = F.regexp_extract_all(F.upper(text), F.lit(r"[^\s{},]+"), 0)
    ids = bind(
        tokens,
        """items -> CASE WHEN forall(items, id -> id = 'NULL' OR try_cast(id AS bigint) IS NOT NULL)
                         THEN try_cast(items AS array<bigint>) END""",
    )
    return F.when(text.rlike(_ID_LIST_PATTERN), ids)


def length_or_null(items: Column | str) -> Column:
    """Return the array length, or null for an empty or null array."""
    return F.nullif(F.array_size(items), F.lit(0))


def length_or_zero(items: Column | str) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def append(items: Column | str, item: Column) -> Column:
    """Append ``item`` to the array, treating a null array as empty."""
    return F.array_append(F.coalesce(items, F.array()), item)


def duplicate_values(items: Column) -> Column:
    """Return the distinct non-null values that occur more than once, in ascending order."""
    duplicates = bind(
        F.sort_array(items),
        "sorted -> filter(sorted, (x, at) -> x = get(sorted, at - 1))",
    )
    return F.array_distinct(duplicates)
