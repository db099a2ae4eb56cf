"""Normalize chat records to canonical turns using schema fingerprinting, in pure Spark SQL.

A record's fingerprint is a hash of its populated nested field paths. A ``Layout`` declares how to
extract turns from records with a given set of paths, and is selected per row by fingerprint. To
support a new dataset, declare a new layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    exists,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    md5,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tillhouse.operators.frames import evaluate_once

_TURNS_TYPE = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleRule:
    """Builds one turn with a fixed role by joining the fields at ``paths`` with a blank line."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class MessagesRule:
    """Builds turns from role and text fields: one per element for array paths, otherwise one."""

    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return self.role, self.text


@dataclass(frozen=True)
class Layout:
    """Turn extraction rules for records with all ``required`` paths; other paths are optional.

    In a path, ``a.b`` is a struct field and ``a[].b`` is a field of each array element. For records
    holding only part of a conversation, ``number`` is the path to the first turn's number.
    """

    name: str
    turns: tuple[FixedRoleRule | MessagesRule, ...]
    required: tuple[str, ...] = ()
    number: str | None = None

    @property
    def paths(self) -> set[str]:
        return {self.number, *chain(*(rule.paths for rule in self.turns))} - {None}

    def fingerprints(self) -> list[str]:
        optional = sorted(self.paths - {*self.required})
        subsets = chain(
            *(combinations(optional, size) for size in range(len(optional) + 1))
        )
        signatures = (",".join(sorted({*self.required, *subset})) for subset in subsets)
        return [hashlib.md5(signature.encode()).hexdigest() for signature in signatures]


_SYSTEM_RULE = FixedRoleRule("system", ("system",))


def _make_single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    rules = (
        _SYSTEM_RULE,
        FixedRoleRule("user", prompt_paths),
        FixedRoleRule("assistant", (response_path,)),
    )
    return Layout(name, rules, required=(prompt_paths[0], response_path))


def _make_multi_turn_layout(name: str, messages_rule: MessagesRule) -> Layout:
    return Layout(name, (_SYSTEM_RULE, messages_rule), required=(messages_rule.role,))


LAYOUTS = (
    Layout(
        "turn_row", (MessagesRule("role", "text"),), required=("role",), number="turn"
    ),
    _make_multi_turn_layout(
        "messages", MessagesRule("messages[].role", "messages[].content")
    ),
    _make_multi_turn_layout(
        "speakers",
        MessagesRule(
            "conversations[].from",
            "conversations[].value",
            {"human": "user", "gpt": "assistant"},
        ),
    ),
    _make_single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _make_single_turn_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _make_single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _make_single_turn_layout("prompt_response", ("prompt",), "response"),
    _make_single_turn_layout("question_answer", ("question", "context"), "answer"),
)


def normalize_turns(
    records: DataFrame,
    id_column: str = "conv_id",
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``turn``, ``role``, ``text`` and ``layout``.

    A record is either the row itself or the JSON in ``json_column``. It is assigned the first
    layout with a fingerprint matching its non-null paths. Only that layout's paths are hashed, so
    extra fields are ignored. If the table schema allows only one layout, it is used for all rows.
    Null roles and texts become empty strings, and duplicate records are preserved.

    Unmatched records, such as null or malformed JSON, are not dropped. Each yields one row with
    null ``layout``, ``role`` and ``text``, and a ``fingerprint`` that distinguishes its structure.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    record = (
        from_json(json_column, _build_schema(known_paths))
        if json_column
        else struct("*")
    )
    parsed = records.select(F.col(id_column).alias("conv_id"), record.alias("record"))
    parsed = evaluate_once(parsed, "record", F.col("record"))
    schema_paths = _get_field_paths(parsed.schema["record"].dataType)
    layouts = [layout for layout in layouts if schema_paths.issuperset(layout.required)]
    paths = sorted(
        schema_paths.intersection(chain(*(layout.paths for layout in layouts)))
    )

    def hash_paths(included_paths: Collection[str]) -> Column:
        populated = (
            when(_has_value(path), path) for path in paths if path in included_paths
        )
        return md5(concat_ws(",", *populated))

    matches = (
        when(hash_paths(layout.paths).isin(layout.fingerprints()), layout.name)
        for layout in layouts
    )
    fallback_name = layouts[0].name if len(layouts) == 1 and not json_column else None
    layout_name = coalesce(*matches, lit(fallback_name).cast("string"))
    classified = parsed.withColumns(
        {"layout": layout_name, "fingerprint": hash_paths(paths)}
    )
    turn_exprs = (
        when(
            F.col("layout") == layout.name, _extract_layout_turns(layout, schema_paths)
        )
        for layout in layouts
    )
    turns = coalesce(*turn_exprs, lit(None).cast(_TURNS_TYPE))
    return classified.select("conv_id", inline_outer(turns), "layout", "fingerprint")


def _extract_layout_turns(layout: Layout, schema_paths: set[str]) -> Column:
    start = (
        _value(layout.number, schema_paths).try_cast("bigint")
        if layout.number
        else lit(0)
    )
    turns = array_compact(
        concat(*(_extract_rule_turns(rule, schema_paths) for rule in layout.turns))
    )
    numbered = transform(
        turns, lambda turn, i: struct(start + i, turn["role"], turn["text"])
    )
    return numbered.cast(_TURNS_TYPE)


def _extract_rule_turns(
    rule: FixedRoleRule | MessagesRule, schema_paths: set[str]
) -> Column:
    """Return the rule's turns as an array, with null for a turn missing from the record."""
    values = [_value(path, schema_paths) for path in rule.paths]

    def make_turn(role: Column, text: Column) -> Column:
        role, text = (coalesce(col, lit("")) for col in (role, text))
        return struct(role.alias("role"), text.alias("text"))

    def normalize_message(role: Column, text: Column) -> Column:
        mapped_roles = (
            when(role == old, new) for old, new in rule.renamed_roles.items()
        )
        return make_turn(coalesce(*mapped_roles, role), text)

    if isinstance(rule, FixedRoleRule):
        text = concat_ws("\n\n", *(when(value != "", value) for value in values))
        return array(
            when(coalesce(*values).isNotNull(), make_turn(lit(rule.role), text))
        )
    return (
        zip_with(*values, normalize_message)
        if "[]" in rule.role
        else array(normalize_message(*values))
    )


def _field(path: str) -> Column:
    return F.col(f"record.{path.replace('[]', '')}")


def _value(path: str, schema_paths: set[str]) -> Column:
    value = _field(path) if path in schema_paths else lit(None)
    if "[]" in path:
        return coalesce(value.cast("array<string>"), array())
    return value.cast("string")


def _has_value(path: str) -> Column:
    return exists(_field(path), isnotnull) if "[]" in path else _field(path).isNotNull()


def _get_field_paths(dtype: DataType, prefix: str = "") -> set[str]:
    if isinstance(dtype, StructType):
        return set().union(
            *(
                _get_field_paths(child.dataType, f"{prefix}.{child.name}")
                for child in dtype
            )
        )
    if isinstance(dtype, ArrayType):
        return _get_field_paths(dtype.elementType, f"{prefix}[]")
    return {prefix.removeprefix(".")}


def _build_schema(paths: Sequence[str]) -> StructType:
    """Build the minimal schema containing all paths, with string leaf fields."""
    children: dict[str, list[str]] = {}
    for head, _, rest in (path.partition(".") for path in paths):
        children.setdefault(head, []).extend([rest] if rest else [])
    fields = []
    for head, child_paths in children.items():
        dtype = _build_schema(child_paths) if child_paths else StringType()
        name = head.removesuffix("[]")
        fields.append(StructField(name, dtype if name == head else ArrayType(dtype)))
    return StructType(fields)
