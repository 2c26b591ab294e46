"""Expressions for handling JSON payloads with an unknown schema as Spark variants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    is_variant_null,
    lit,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from varve.functions.compare import as_column

# Maps each Spark type to the variant types that the parser infers for matching JSON values.
_VARIANT_TYPES = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
}

# Matches numbers that may not round-trip through a variant: fractions, exponents or many digits.
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{39})"
_NEXT_NUMBER = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-+.\deE]++)"""
# An arbitrary prefix that marks a number encoded as a string.
_NUMBER_MARKER = "number-7c1f0b9e54d24a6f:"


def parse_payload(text: Column | str, data_type: str = "variant") -> Column:
    """Parse exactly one strict JSON value as ``data_type``, returning null for any other input.

    Spark's parser rejects duplicate keys and unescaped control characters but ignores trailing
    content. To detect it, the text is wrapped in an array with its own hash as a sentinel, and is
    accepted only if that sentinel is the second element.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def unwrap(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(is_single_value, try_variant_get(pair, "$[0]", data_type))

    # Bind the result to a lambda variable so that ``unwrap`` can reuse it without reparsing.
    return transform(array(try_parse_json(wrapped)), unwrap)[0]


def escape_newlines(text: Column | str) -> Column:
    """Escape each line feed as backslash-n.

    This repairs unescaped newlines inside JSON strings but corrupts pretty-printed JSON, so use it
    only on text that failed to parse.
    """
    return replace(text, lit("\n"), lit("\\n"))


def json_path(value: Column | str, path: str, data_type: str) -> Column:
    """Extract the field at a case-sensitive ``path``; null if missing or of another JSON type.

    ``"7"`` and ``7.0`` do not match ``bigint``, and ``7`` does not match ``string``. Types with no
    JSON equivalent, such as ``date`` or ``array<int>``, are cast where possible.
    """
    typed_value = try_variant_get(value, path, data_type)
    accepted_types = _VARIANT_TYPES.get(data_type.lower())
    if accepted_types is None:
        return typed_value
    actual_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(substring_index(actual_type, "(", 1).isin(accepted_types), typed_value)


def array_length(value: Column | str) -> Column:
    """Return the length of a JSON array, or null for any other value."""
    return array_size(try_variant_get(value, "$", "array<variant>")).cast("bigint")


def object_fields(value: Column | str) -> Column:
    """Return a JSON object as a map from field name to value, or null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column | str) -> Column:
    """Return whether a value is a JSON object. Avoids the copy made by :func:`object_fields`."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the type: ``array``, ``object``, ``string``, ``boolean``, ``number`` or ``null``."""
    scalar_type = schema_of_variant(value)
    return (
        when(array_length(value).isNotNull(), "array")
        .when(is_object(value), "object")
        .when(is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(as_column(value).isNotNull(), "number")
    )


def serialize_payload(value: Column | str) -> Column:
    """Serialize a variant, struct or array to compact JSON, including null fields."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return to_json(value, options)


def extract_raw_json_values(text: Column | str) -> Column:
    """Extract array elements or object values as JSON strings, preserving numeric literals.

    Returns null if all numbers already round-trip through :func:`serialize_payload`. Otherwise,
    every number is masked as a string during parsing to prevent rounding or reformatting.
    """

    def serialize_values(document: Column) -> Column:
        elements = try_variant_get(document, "$", "array<variant>")
        values = coalesce(elements, map_values(object_fields(document)))
        marker_pattern = f'"{_NUMBER_MARKER}([^"]*)"'
        return transform(
            values, lambda value: regexp_replace(to_json(value), marker_pattern, "$1")
        )

    masked = regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    raw_values = transform(array(try_parse_json(masked)), serialize_values)[0]
    return when(as_column(text).rlike(_INEXACT_NUMBER), raw_values)
