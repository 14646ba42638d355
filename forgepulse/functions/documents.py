"""Strict JSON validation and typed field access using Spark's variant type."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Disable two non-standard JSON extensions that Spark's reader accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it does not collide with any key in the input.
_SENTINEL = f"marker_{uuid.uuid4().hex}"

# Maps the prefix of a variant's Spark type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array with a sentinel, which is second only if ``text`` is exactly one value.

    Spark's parsers ignore trailing content after a complete value. Without the sentinel, the second of
    two events on one line would be silently dropped.
    """
    return concat(lit("["), text, lit(f', {{"{_SENTINEL}": true}}]'))


def _apply_once(function: Callable[[Column], Column], value: Column) -> Column:
    """Return ``function(value)``, evaluating ``value`` once even if it is referenced multiple times."""
    return get(transform(array(value), function), 0)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object, ignoring surrounding whitespace."""
    elements = from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{_SENTINEL}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return elements.eqNullSafe(expr("array(struct(boolean(null)), struct(true))"))


def is_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type, ignoring surrounding whitespace."""
    elements = from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(lit(f'{{"{_SENTINEL}":true}}')))


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def extract_raw_json_field(text: Column, key: str, parsed: Column) -> Column:
    """Extract a field from a JSON object as raw JSON, preserving numeric literals and escape sequences.

    ``parsed`` is the field as read by :func:`parse_object` with a string type. It is accurate for most
    objects, but string values lose their quotes and decimals are rounded to doubles. When either may
    apply, the text is reparsed with escapes, numbers and the opening quote encoded as placeholders.
    """
    escapes = [
        ("\\\\", f"{_SENTINEL}B"),
        ('\\"', f"{_SENTINEL}Q"),
        ("\\", f"{_SENTINEL}E"),
    ]
    string_start_pattern = rf'"{key}"\s*:\s*"'
    next_number_pattern = r'\G((?:[^"\d-]++|"[^"]*+")*+)([-\d][-+.\deE]*+)'
    encoded = regexp_replace(
        _replace_all(text, escapes), string_start_pattern, f"$0{_SENTINEL}S"
    )
    encoded = regexp_replace(
        encoded, next_number_pattern, f'$1"{_SENTINEL}<$2{_SENTINEL}>"'
    )

    def decode_placeholders(value: Column) -> Column:
        quoted = regexp_replace(value, rf"(?s)\A{_SENTINEL}S(.*)", '"$1"')
        stripped = regexp_replace(
            quoted, f'"?{_SENTINEL}<|{_SENTINEL}>"?|{_SENTINEL}S', ""
        )
        return _replace_all(
            stripped, [(placeholder, escape) for escape, placeholder in escapes]
        )

    raw_value = decode_placeholders(
        from_json(encoded, f"`{key}` string", _STRICT_JSON_OPTIONS)[key]
    )
    needs_reparse = text.rlike(
        rf'{string_start_pattern}|(?:"\s*+:|[,\[])\s*+-?\d++[.eE]'
    )
    return when(parsed.isNotNull(), coalesce(when(needs_reparse, raw_value), parsed))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct with schema ``fields_ddl``; return null if it fails :func:`is_json_object`.

    Validation and extraction share a single parse. The reader skips fields on both type mismatches
    and syntax errors, so only records flagged as corrupt are validated a second time.
    """

    def extract_if_valid(result: Column) -> Column:
        record = get(result[_SENTINEL], 0)
        next_element = get(result[_SENTINEL], 1)
        is_valid = next_element[_SENTINEL].isNotNull() & (
            result["stepped_over"].isNull() | is_json_object(text)
        )
        return when(is_valid, record.dropFields(_SENTINEL))

    parsed = from_json(
        concat(lit(f'{{"{_SENTINEL}": '), _wrap_with_sentinel(text), lit("}")),
        f"stepped_over string, {_SENTINEL} array<struct<{_SENTINEL} boolean, {fields_ddl}>>",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "stepped_over"},
    )
    return _apply_once(extract_if_valid, parsed)


def parse_variant(text: Column) -> Column:
    """Parse ``text`` as a variant; return null unless it is exactly one JSON value with no duplicate keys."""

    def extract_if_single_value(elements: Column) -> Column:
        return when(
            try_variant_get(elements, f"$[1].{_SENTINEL}", "boolean"),
            get_variant_value(elements, "$[0]"),
        )

    return _apply_once(
        extract_if_single_value, try_parse_json(_wrap_with_sentinel(text))
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse the result instead of recomputing it.

    Catalyst inlines a column's expression into every pushed-down predicate, which would parse
    a document once per condition. The generator blocks this predicate pushdown.
    """
    return explode(array(value))


def get_variant_value(document: Column, path: str) -> Column:
    """Return the value at ``path`` in a variant, or null if the path does not exist."""
    return try_variant_get(document, path, "variant")


def get_typed_value(document: Column, path: str, sql_type: str) -> Column:
    """Return the ``string``, ``bigint`` or ``boolean`` at ``path``, or null on a type mismatch.

    A plain cast would coerce ``"12"`` to a number and ``1`` to true.
    """
    value = get_variant_value(document, path)
    return when(schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    type_map = create_map(*[lit(text) for pair in _JSON_TYPES.items() for text in pair])
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_map, type_prefix), lit("number"))
