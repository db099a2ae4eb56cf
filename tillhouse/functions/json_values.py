"""Strict type conversions for JSON values stored in VARIANT columns.

Spark's built-in casts are too lenient for ingestion: they coerce ``true`` to 1 and 2.5 to 2. These
functions return null instead, and the caller decides whether the record is invalid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    is_variant_null,
    lit,
    regexp_extract,
    rint,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
)

_NUMERIC_PATTERN = r"\A(-?[0-9]+(?:\.[0-9]+)?)\z"
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0+)?\z"
_BIGINT_BOUND = float(2**63)


def is_present(value: Column) -> Column:
    """Return true unless the field is missing or a JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type (array, boolean, number, object or string), or null for a JSON null."""
    type_prefix = substring(schema_of_variant(value), 1, 2)
    types_by_prefix = {
        "AR": "array",
        "BO": "boolean",
        "BI": "number",
        "DE": "number",
        "DO": "number",
        "OB": "object",
        "ST": "string",
    }
    type_map = create_map(
        *(lit(text) for entry in types_by_prefix.items() for text in entry)
    )
    return try_element_at(type_map, type_prefix)


def as_integer(value: Column) -> Column:
    """Cast a JSON integer of up to 64 bits to bigint; other values, like "4" or 4.0, are null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number or a numeric string such as "-12.50" to double."""
    parsed = regexp_extract(value.cast("string"), _NUMERIC_PATTERN, 1).try_cast(
        "double"
    )
    return coalesce(parsed, when(_is_floating(value), value.try_cast("double")))


def as_whole_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to bigint if it is integral and fits in 64 bits."""
    parsed = regexp_extract(value.cast("string"), _INTEGER_PATTERN, 1).try_cast(
        "bigint"
    )
    number = value.try_cast("double")
    is_integral_float = (
        _is_floating(value) & (number == rint(number)) & (number < _BIGINT_BOUND)
    )
    return coalesce(parsed, when(is_integral_float, number.try_cast("bigint")))


def _is_floating(value: Column) -> Column:
    """Return true for numbers with an exponent or over 38 digits; others are stored exactly."""
    return schema_of_variant(value) == "DOUBLE"
