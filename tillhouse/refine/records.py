"""Parse bronze JSON against the declared schema and validate each record.

Most records match the declared types and take a single-pass fast path through Spark's JSON reader.
Only the rest are reparsed using variants, so each value can be converted or rejected individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.functions import dates, json_values
from tillhouse.functions.compare import any_of
from tillhouse.operators.documents import (
    allow_duplicate_keys,
    parse_json_strict,
    parse_json_lenient,
    bind_once,
)
from tillhouse.operators.frames import evaluate_once
from tillhouse.schemas import CARTS, LINE_FIELDS, LINES_PATH, SNAPSHOT_TABLES, Field
from tillhouse.session import built_once

MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"

# Schema of a JSON value: a type name, a dict of field schemas, or a list of one element schema.
Shape = str | dict[str, "Shape"] | list["Shape"]

_NUMBER_PARSERS = {
    "bigint": json_values.as_whole_number,
    "double": json_values.as_number,
}
_TEXT_PARSERS = {"date": dates.parse_date, "timestamp_ntz": dates.parse_timestamp_utc}


def parse_records(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Add the entity's flattened, typed columns to its bronze records, plus ``lines`` for carts.

    ``problem`` is null for valid records. Otherwise it is the first that applies of ``malformed``
    (not a JSON object), ``missing_id`` and ``bad_number``. Other missing fields and invalid dates
    become null without failing validation.
    """
    allow_duplicate_keys(bronze_df.sparkSession)
    validated_df = evaluate_once(bronze_df, "judged", _parse_and_validate(entity))
    return validated_df.select(
        *bronze_df.columns, *_flat_columns(entity), "judged.problem"
    )


def record_shape(entity: str) -> Shape:
    """Return an entity's declared schema, nested as in the source."""
    schema = _build_shape(SNAPSHOT_TABLES[entity].fields)
    return (
        schema | {LINES_PATH: [_build_shape(LINE_FIELDS)]}
        if entity == CARTS.entity
        else schema
    )


@built_once
def _parse_and_validate(entity: str) -> Column:
    """Build a struct of the typed ``record`` and its validation error, ``problem``."""
    schema = record_shape(entity)

    def build_result(record: Column, error: Column) -> Column:
        return struct(record.alias("record"), error.cast("string").alias("problem"))

    def validate_strict(record: Column) -> Column:
        return when(record["id"].isNotNull(), build_result(record, lit(None)))

    def validate_lenient(document: Column) -> Column:
        return bind_once(
            _convert_numbers(document, schema),
            lambda record: build_result(
                record,
                when(document.isNull(), MALFORMED)
                .when(~json_values.is_present(document["id"]), MISSING_ID)
                .when(_has_failed_numeric_cast(document, record, schema), BAD_NUMBER),
            ),
        )

    return coalesce(
        bind_once(parse_json_strict("payload", _spark_type(schema)), validate_strict),
        bind_once(
            parse_json_lenient("payload", _spark_type(schema, numbers_as="variant")),
            validate_lenient,
        ),
    )


def _convert_numbers(value: Column, schema: Shape) -> Column:
    """Recursively convert numeric fields from variants to their declared types."""
    if isinstance(schema, dict):
        return struct(
            *(
                _convert_numbers(value[name], schema[name]).alias(name)
                for name in schema
            )
        )
    if isinstance(schema, list):
        return transform(value, lambda element: _convert_numbers(element, schema[0]))
    return _NUMBER_PARSERS[schema](value) if schema in _NUMBER_PARSERS else value


def _has_failed_numeric_cast(value: Column, converted: Column, schema: Shape) -> Column:
    """Check whether any numeric field present in the source was converted to null."""
    if isinstance(schema, dict):
        numeric_fields = [
            name for name in schema if schema[name] not in ("string", "array<string>")
        ]
        return any_of(
            _has_failed_numeric_cast(value[name], converted[name], schema[name])
            for name in numeric_fields
        )
    if isinstance(schema, list):
        cast_failures = zip_with(
            value,
            converted,
            lambda raw, parsed: _has_failed_numeric_cast(raw, parsed, schema[0]),
        )
        return array_contains(cast_failures, True)
    return converted.isNull() & json_values.is_present(value)


@built_once
def _flat_columns(entity: str) -> tuple[Column, ...]:
    columns = []
    for field in SNAPSHOT_TABLES[entity].fields:
        value = col(f"judged.record.{field.path}")
        if field.is_list:
            value = concat_ws(",", value)
        elif field.silver_type in _TEXT_PARSERS:
            value = _TEXT_PARSERS[field.silver_type](value)
        columns.append(value.alias(field.name))
    if entity == CARTS.entity:
        items_type = _spark_type(
            [{field.name: field.silver_type for field in LINE_FIELDS}]
        )
        columns.append(
            col(f"judged.record.{LINES_PATH}").cast(items_type).alias("lines")
        )
    return tuple(columns)


def _build_shape(fields: Sequence[Field]) -> dict[str, Shape]:
    schema: dict = {}
    for field in fields:
        *parents, leaf = field.path.split(".")
        parent = reduce(lambda node, name: node.setdefault(name, {}), parents, schema)
        string_type = "array<string>" if field.is_list else "string"
        parent[leaf] = (
            field.silver_type if field.silver_type in _NUMBER_PARSERS else string_type
        )
    return schema


def _spark_type(schema: Shape, numbers_as: str | None = None) -> str:
    if isinstance(schema, dict):
        field_ddls = (
            f"{name}: {_spark_type(field_schema, numbers_as)}"
            for name, field_schema in schema.items()
        )
        return f"struct<{', '.join(field_ddls)}>"
    if isinstance(schema, list):
        return f"array<{_spark_type(schema[0], numbers_as)}>"
    return numbers_as if numbers_as and schema in _NUMBER_PARSERS else schema
