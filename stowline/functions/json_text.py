"""Strict JSON handling that preserves values verbatim.

``from_json`` is too lenient for validation: it ignores trailing content after the document,
reformats numbers (``12345678.5`` becomes ``1.23456785E7``) and cannot tell ``5`` from ``"5"``.
Here Spark's parser validates the syntax and decodes the keys, then the text is split on top-level
commas and colons. In this module, a *value* is one of those raw substrings, including any quotes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.binding import bind, bind_sql

# Java regex matches an explicit character list several times faster than a class with ranges.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(32))
_STRING_PATTERN = rf'"(?:[^"\\{_CONTROL_CHARS}]+|\\["\\/bfnrtu])*+"'
_STRUCTURAL_CHARS = r"\[\]{},:"

# Split the text into tokens, each ending at the next structural character outside a string.
_TOKENS_SQL = rf"""regexp_extract_all(text, r'\G(?:{_STRING_PATTERN}|[^{_STRUCTURAL_CHARS}"\x27]+)*+[{_STRUCTURAL_CHARS}]', 0)"""


def _find_tokens_ending_with(brackets: str) -> str:
    condition = " OR ".join(f"endswith(step, '{bracket}')" for bracket in brackets)
    return f"array_compact(transform(steps, (step, at) -> if({condition}, at, NULL)))"


# Nesting depth is derived without a running sum: between the k-th closing bracket and the
# (k + d + 1)-th opening bracket it is at most d. So d = 0 detects trailing content after the
# document, and d = 1 finds the top-level delimiters.
_IS_SINGLE_VALUE_SQL = r"""
    size(opens) = size(closes) AND get(closes, size(closes) - 1) = size(steps) - 1
    AND forall(transform(opens, (at, k) -> k = 0 OR at < get(closes, k - 1)), nested -> nested)
    AND btrim(text, ' \t\r\n') = btrim(concat_ws('', steps), ' \t\r\n')"""
_TOP_LEVEL_DELIMITERS_SQL = """
    flatten(zip_with(
        array(0) || slice(closes, 1, size(closes) - 1),
        slice(opens, 2, size(opens)) || array(size(steps)),
        (after, before) -> if(after + 1 < before, sequence(after + 1, before - 1), array())))"""
_SPLIT_AT_LAMBDA = r"""
    cuts -> zip_with(
        array(0) || slice(cuts, 1, size(cuts) - 1), cuts,
        (after, cut) -> btrim(
            concat_ws('', slice(steps, after + 2, cut - after - 1),
                      left(steps[cut], len(steps[cut]) - 1)),
            ' \t\r\n'))"""

# The substrings between top-level delimiters, or null unless the text is a single array or object.
_TOP_LEVEL_PARTS_SQL = bind_sql(
    _TOKENS_SQL,
    f"""steps -> zip_with(
            array({_find_tokens_ending_with("[{")}), array({_find_tokens_ending_with("]}")}),
            (opens, closes) -> if({_IS_SINGLE_VALUE_SQL}, {bind_sql(_TOP_LEVEL_DELIMITERS_SQL, _SPLIT_AT_LAMBDA)}, NULL))[0]""",
)

_LAST_INDEX_PER_KEY_SQL = bind_sql(
    "sort_array(transform(keys, (key, at) -> named_struct('key', key, 'at', at)))",
    """sorted -> map_from_entries(transform(
           filter(sorted, (entry, at) -> NOT entry.key <=> get(sorted, at + 1).key),
           entry -> (entry.key, parts[2 * entry.at + 1])))""",
)

MEMBERS_LAMBDA = f"""
    text -> zip_with(
        array(json_object_keys(text)), array({_TOP_LEVEL_PARTS_SQL}),
        (keys, parts) -> CASE
            WHEN keys IS NULL OR parts IS NULL THEN NULL
            WHEN size(array_distinct(keys)) < size(keys) THEN {_LAST_INDEX_PER_KEY_SQL}
            ELSE map_from_arrays(keys, transform(keys, (key, at) -> parts[2 * at + 1]))
        END)[0]"""

_ELEMENTS_LAMBDA = f"text -> slice({_TOP_LEVEL_PARTS_SQL}, 1, json_array_length(text))"


def members(text: Column | str) -> Column:
    """Return a map of keys to raw values, or null unless ``text`` is exactly one JSON object.

    For duplicate keys, the last value is kept.
    """
    return bind(text, MEMBERS_LAMBDA)


def elements(text: Column | str) -> Column:
    """Return an array of raw values, or null unless ``text`` is exactly one JSON array."""
    return bind(text, _ELEMENTS_LAMBDA)


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Never returns null."""
    return F.array_size(elements(_enclose("[", text, "]"))).eqNullSafe(1)


def kind(value: Column | str) -> Column:
    """Return the JSON type of ``value``: object, array, string, number, boolean or null."""
    return bind(
        F.substring(value, 1, 1),
        """first -> CASE WHEN first = '"' THEN 'string'
                         WHEN first = '{' THEN 'object'
                         WHEN first = '[' THEN 'array'
                         WHEN first = 'n' THEN 'null'
                         WHEN first IN ('t', 'f') THEN 'boolean'
                         WHEN first IS NOT NULL THEN 'number' END""",
    )


def quote(text: Column | str) -> Column:
    """Encode ``text`` as a JSON string with minimal escaping. SQL null becomes ``null``."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def document(*fields: Column | str) -> Column:
    """Serialize columns as a JSON object with one member per column, including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def member(key: Column | str, value: Column) -> Column:
    """Format a ``"key":value`` pair for use with :func:`object_of`."""
    return F.concat(quote(key), F.lit(":"), value)


def object_of(member_list: Column | str) -> Column:
    """Build a JSON object from an array of :func:`member` strings."""
    return _enclose("{", F.array_join(member_list, ","), "}")


def array_of(values: Column | str) -> Column:
    """Build a JSON array from an array of raw values."""
    return _enclose("[", F.array_join(values, ","), "]")


def build_json_object(values: Mapping[str, Column]) -> Column:
    """Build a JSON object from values that are already serialized. SQL nulls are omitted."""
    return object_of(
        F.array(*(member(F.lit(key), value) for key, value in values.items()))
    )


def _enclose(prefix: str, text: Column | str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
