"""Parse JSON objects into typed structs, with the same strictness as :mod:`.json_text`.

Most documents take a fast path with a single ``from_json`` call. The few that it rejects or might
parse differently fall back to member-by-member parsing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.binding import bind, bind_sql
from stowline.functions.json_text import MEMBERS_LAMBDA, elements
from stowline.functions.times import FROM_EPOCH_MILLIS

RecordSchema = Mapping[str, "str | Shape"]


class _FieldParser(NamedTuple):
    """SQL fragments for parsing one field type."""

    exact: str
    """Expression that parses the member's raw JSON text, bound as ``value``."""
    parsed_as: str
    """Spark type to use in the ``from_json`` schema."""
    finish: str = "{0}"
    """Expression template that converts the ``from_json`` output to the final value."""


_STRING_CASE_SQL = r"""
    WHEN startswith(value, '"')
    THEN if(contains(value, '\\'), string(try_parse_json(value)),
            substr(value, 2, len(value) - 2))"""

_TEXT_SQL = f"CASE {_STRING_CASE_SQL} WHEN value <> 'null' THEN value END"

_DOUBLE_SQL = r"""
    CASE WHEN value RLIKE r'\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?\z'
          AND abs(double(value)) < double('Infinity') THEN double(value) END"""

_EXACT_INTEGER_LAMBDA = """
    number -> CASE WHEN number = floor(number) AND double(number) = double(value)
                   THEN try_cast(number AS bigint) END"""

_INTEGER_SQL = rf"""
    CASE WHEN value RLIKE r'\A-?[0-9]++(\.0++)?\z'
         THEN try_cast(substring_index(value, '.', 1) AS bigint)
         WHEN value RLIKE r'\A-?[0-9.]++[eE][+-]?0*[0-9]{{1,3}}\z'
         THEN {bind_sql("try_cast(value AS decimal(38, 19))", _EXACT_INTEGER_LAMBDA)} END"""

_VARIANT_TO_INTEGER_SQL = "try_cast(to_json({0}) AS bigint)"

_FIELD_PARSERS = {
    "text": _FieldParser(_TEXT_SQL, "string"),
    "string": _FieldParser(
        f"CASE {_STRING_CASE_SQL} END",
        "variant",
        "if(schema_of_variant({0}) = 'STRING', string({0}), NULL)",
    ),
    "boolean": _FieldParser(
        "CASE value WHEN 'true' THEN true WHEN 'false' THEN false END", "boolean"
    ),
    "double": _FieldParser(_DOUBLE_SQL, "double"),
    "number": _FieldParser(bind_sql(_TEXT_SQL, f"value -> {_DOUBLE_SQL}"), "double"),
    "bigint": _FieldParser(_INTEGER_SQL, "variant", _VARIANT_TO_INTEGER_SQL),
    "int": _FieldParser(
        f"try_cast({_INTEGER_SQL} AS int)",
        "variant",
        f"try_cast({_VARIANT_TO_INTEGER_SQL} AS int)",
    ),
    "timestamp_ntz": _FieldParser(
        bind_sql(_INTEGER_SQL, FROM_EPOCH_MILLIS),
        "variant",
        bind_sql(_VARIANT_TO_INTEGER_SQL, FROM_EPOCH_MILLIS),
    ),
    "json": _FieldParser("value", "variant", "to_json({0})"),
}

# Numeric members that from_json might reformat: anything but a short, plain integer or decimal.
_UNSAFE_NUMBER_PATTERN = (
    r":\s*+(?=[-0-9])"
    r"(?!(?:0|-?[1-9][0-9]{0,17}|-?[0-9]{1,7}\.(?:0|(?!000)[0-9]{0,7}[1-9]))\s*[,}])"
)

_STRICT_JSON_OPTIONS = """
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'rejected')"""


def record(text: Column | str, schema: RecordSchema) -> Column:
    """Parse selected members into a struct, or null unless ``text`` is exactly one JSON object.

    ``schema`` maps each key to a field type accepted by :func:`read`, or to a nested schema.
    """
    return bind(
        text,
        f"text -> coalesce({_parse_with_from_json(schema)}, {_parse_by_member('text', schema)})",
    )


def parse_record_array(text: Column | str, schema: RecordSchema) -> Column:
    """Parse each element as a :func:`record`, or null unless ``text`` is exactly one JSON array."""
    return F.transform(elements(text), lambda element: record(element, schema))


def texts(text: Column | str, keys: Iterable[str]) -> Column:
    """Parse a :func:`record` in which each of ``keys`` has the ``text`` field type."""
    return record(text, dict.fromkeys(keys, "text"))


def read(value: Column | str, field_type: str) -> Column:
    """Parse a raw JSON value as ``field_type``, returning null on a type mismatch.

    ``field_type`` is one of:

    - ``string``, ``boolean`` or ``double``;
    - ``int`` or ``bigint``: an integer, including forms such as ``5.0`` or ``5e3``;
    - ``timestamp_ntz``: integer epoch milliseconds;
    - ``number``: a double, optionally quoted;
    - ``text``: the content of a string, or any other value verbatim;
    - ``json``: the value as JSON text.
    """
    return bind(value, f"value -> {_FIELD_PARSERS[field_type].exact}")


def _parse_with_from_json(schema: RecordSchema) -> str:
    """Build the fast-path SQL, which evaluates to null wherever ``from_json`` is unreliable.

    The text is wrapped in an array. As long as it contains no ``]`` that could close the array
    early, the parser must consume all of it and therefore detects trailing content.
    """
    wrapper_schema = f"found array<{_build_parse_schema(schema)}>, rejected string"
    parsed_sql = f"""from_json('{{"found":[' || text || ']}}', '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"""
    concat_args = ", ".join(["''", *_iter_text_fields("doc", schema)])
    converted_sql = bind_sql(
        bind_sql(
            parsed_sql,
            "p -> if(p.rejected IS NULL AND size(p.found) = 1, p.found[0], NULL)",
        ),
        f"doc -> if(contains(concat_ws({concat_args}), '{{'), NULL, {_convert_parsed_fields('doc', schema)})",
    )
    return f"if(contains(text, ']') OR text RLIKE r'{_UNSAFE_NUMBER_PATTERN}', NULL, {converted_sql})"


def _parse_by_member(text: str, schema: RecordSchema) -> str:
    fields = {
        key: (
            bind_sql(
                f"members[{key!r}]", f"value -> {_FIELD_PARSERS[field_type].exact}"
            )
            if isinstance(field_type, str)
            else _parse_by_member(f"members[{key!r}]", field_type)
        )
        for key, field_type in schema.items()
    }
    return bind_sql(
        bind_sql(text, MEMBERS_LAMBDA),
        f"members -> {_build_nullable_struct('members', fields)}",
    )


def _build_parse_schema(field_type: str | RecordSchema) -> str:
    if isinstance(field_type, str):
        return _FIELD_PARSERS[field_type].parsed_as
    return f"struct<{', '.join(f'`{key}` {_build_parse_schema(child_type)}' for key, child_type in field_type.items())}>"


def _convert_parsed_fields(path: str, field_type: str | RecordSchema) -> str:
    if isinstance(field_type, str):
        return _FIELD_PARSERS[field_type].finish.format(path)
    fields = {
        key: _convert_parsed_fields(f"{path}.`{key}`", child_type)
        for key, child_type in field_type.items()
    }
    unchanged = all(field_sql == f"{path}.`{key}`" for key, field_sql in fields.items())
    return path if unchanged else _build_nullable_struct(path, fields)


def _iter_text_fields(path: str, field_type: str | RecordSchema) -> Iterator[str]:
    if field_type == "text":
        yield path
    elif not isinstance(field_type, str):
        for key, child_type in field_type.items():
            yield from _iter_text_fields(f"{path}.`{key}`", child_type)


def _build_nullable_struct(source_sql: str, fields: Mapping[str, str]) -> str:
    struct_args = ", ".join(
        f"{key!r}, {field_sql}" for key, field_sql in fields.items()
    )
    return f"if({source_sql} IS NULL, NULL, named_struct({struct_args}))"
