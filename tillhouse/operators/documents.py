"""Strict, all-or-nothing JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped as the first element of an array and accepted only if an end marker directly follows. The
marker is random, so the input cannot spoof it.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from tillhouse.functions import json_values
from tillhouse.functions.compare import any_of
from tillhouse.operators.frames import evaluate_once

# By default the parser treats long strings, long numbers and deep nesting as malformed JSON.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_PARTS = f"parts_{uuid.uuid4().hex[:12]}"
_END_MARKER = f"end_{uuid.uuid4().hex[:12]}"
_LONG_NUMBER_PATTERN = "[0-9.]{16,}"
_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def parse_json_strict(text: Column | str, struct_type: str) -> Column:
    """Parse a JSON object into a struct; return null on malformed input or any type mismatch."""
    fields_ddl = struct_type.removeprefix("struct<").removesuffix(">")
    element_schema = f"struct<{fields_ddl or 'unused: string'}, {_END_MARKER}: boolean>"
    wrapped_json = concat(
        lit(f'{{"{_PARTS}":['), text, lit(f',{{"{_END_MARKER}":true}}]}}')
    )

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope["flaw"].isNull() & get(envelope[_PARTS], 1)[_END_MARKER]
        return when(is_valid, get(envelope[_PARTS], 0).dropFields(_END_MARKER))

    envelope = from_json(
        wrapped_json,
        f"{_PARTS} array<{element_schema}>, flaw string",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(envelope, unwrap)


def parse_json_lenient(text: Column | str, schema: str) -> Column:
    """Parse JSON with ``schema``, setting individual fields to null on a type mismatch.

    Returns null if the text is malformed or its top-level type does not match the schema, such as
    an array where an object is expected. A well-formed object over Spark's 128 MiB variant limit
    raises an error instead of being treated as malformed. Call ``allow_duplicate_keys`` first.
    """

    def unwrap(envelope: Column) -> Column:
        is_valid = try_variant_get(envelope, "$[1]", "string") == _END_MARKER
        is_too_large = (
            envelope.isNull() & parse_json_strict(text, "struct<>").isNotNull()
        )
        return when(is_valid, try_variant_get(envelope, "$[0]", schema)).when(
            is_too_large, raise_error("A well-formed JSON text is too large to be read")
        )

    wrapped_json = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    return bind_once(_as_variant(wrapped_json), unwrap)


def with_parsed_json(df: DataFrame, text_column: str, schema: str) -> DataFrame:
    """Parse ``text_column`` with ``parse_json_lenient`` and add the result as ``document``."""
    allow_duplicate_keys(df.sparkSession)
    return evaluate_once(df, "document", parse_json_lenient(text_column, schema))


def build_arrays_schema(
    fields: Sequence[str], element_type: str, *extra_fields: str
) -> str:
    """Build a struct DDL schema in which each of ``fields`` is an array of ``element_type``."""
    field_defs = [*(f"{name}: array<{element_type}>" for name in fields), *extra_fields]
    return f"struct<{', '.join(field_defs)}>"


def extract_array_elements(
    text: Column, fields: Sequence[str], select_array: Callable[[Column], Column]
) -> Column:
    """Extract the elements of an array in a JSON object; return null if there is no such array.

    ``select_array`` chooses the array among the object's ``fields``. Each element's ``copy`` comes
    from ``from_json``, which is fast and preserves field order and the difference between 4 and
    4.0. However, it unquotes bare strings and rounds decimals to double precision. The rare inputs
    with either are also parsed as variants, which gives the affected elements a ``correction``.
    """
    string_schema = build_arrays_schema(fields, "string")
    empty_array = array().cast("array<string>")

    def try_fast_path(copies: Column) -> Column:
        # Once unquoted, only a string that starts with a brace could be mistaken for an object.
        has_ambiguous_string = any_of(
            text.contains(f'"{brace}') for brace in ("{", r"\u007")
        )
        are_objects = (
            forall(copies, lambda copy: copy.startswith("{")) & ~has_ambiguous_string
        )
        elements = arrays_zip(copies.alias("copy"), empty_array.alias("correction"))
        return when(are_objects & ~_has_inexact_number(text), elements)

    def reconcile_element(variant: Column, copy: Column) -> Column:
        copy = when(json_values.is_object(variant), copy)
        is_lossless = to_json(_as_variant(copy)).eqNullSafe(to_json(variant))
        correction = when(~is_lossless, to_json(variant))
        return struct(copy.alias("copy"), correction.alias("correction"))

    fast_path_result = bind_once(
        select_array(parse_json_strict(text, string_schema)), try_fast_path
    )
    variants = select_array(
        parse_json_lenient(text, build_arrays_schema(fields, "variant"))
    )
    # If the JSON is nested too deeply to copy as strings, every element uses its correction.
    copies = coalesce(
        select_array(from_json(text, string_schema, UNLIMITED_JSON_OPTIONS)),
        empty_array,
    )
    return coalesce(fast_path_result, zip_with(variants, copies, reconcile_element))


def explode_records(
    df: DataFrame, elements: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode ``extract_array_elements`` output into ``index``, ``record_id`` and ``payload``."""
    allow_duplicate_keys(df.sparkSession)
    raw_json = coalesce("element.copy", "element.correction")
    return df.select(
        *keep_columns, posexplode(elements).alias("index", "element")
    ).select(
        *keep_columns,
        "index",
        parse_json_strict(raw_json, "struct<id: bigint>")["id"].alias("record_id"),
        coalesce("element.correction", "element.copy").alias("payload"),
    )


def _as_variant(text: Column) -> Column:
    """Parse JSON as a variant. Unlike ``try_parse_json``, this allows raising the parser limits."""
    return from_json(text, "variant", _STRICT_JSON_OPTIONS)


def _has_inexact_number(text: Column) -> Column:
    """Check whether the JSON text has a decimal that does not round-trip through a double."""
    return exists(
        regexp_extract_all(text, lit(_LONG_NUMBER_PATTERN), 0),
        lambda number: number.contains(".")
        & (number.try_cast("double").cast("string") != number),
    )
