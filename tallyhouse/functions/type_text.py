"""Parse nested catalog type strings, such as ``array<struct<a:int>>``, into their leaf fields.

Spark's type parser is unsuitable here because it rejects unknown and malformed types and normalizes the rest.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_CONTAINER = re.compile(r"(struct|array|map)<(.*)>", re.DOTALL)
_OPENING_BRACKETS = {">": "<", ")": "("}
_MEMBER_NAMES = {"array": ("element",), "map": ("key", "value")}
_LEAF_FIELDS_TYPE = pa.list_(
    pa.struct(
        [("suffix", pa.string()), ("leaf_type", pa.string()), ("depth", pa.int32())]
    )
)


def leaf_fields(type_name: Column) -> Column:
    """Return a type's leaf fields in declaration order, as an array of ``(suffix, leaf_type, depth)``."""

    @arrow_udf("array<struct<suffix: string, leaf_type: string, depth: int>>")
    def expand_types(type_names: pa.Array) -> pa.Array:
        encoded = type_names.dictionary_encode()
        expanded = [parse_leaf_fields(name) for name in encoded.dictionary.to_pylist()]
        return pa.array(expanded, _LEAF_FIELDS_TYPE).take(encoded.indices)

    return expand_types(type_name)


def parse_leaf_fields(type_name: str) -> list[tuple[str, str, int]]:
    """Parse a type string into leaf fields. Each suffix is a path relative to the column, such as ``.element.a``."""
    leaves, stack = [], [("", type_name, 0)]
    while stack:
        suffix, field_type, depth = stack.pop()
        members = _members(field_type)
        if not members:
            leaves.append((suffix, field_type, depth))
        stack.extend(
            (f"{suffix}.{name}", member_type, depth + 1)
            for name, member_type in reversed(members)
        )
    return leaves


def _members(type_name: str) -> list[tuple[str, ...]]:
    """Return the names and types of a container's direct children, or ``[]`` for a primitive or malformed type."""
    container = _CONTAINER.fullmatch(type_name)
    parts = _split_outside_brackets(container[2]) if container else []
    if not parts or not all(parts):
        return []
    if container[1] == "struct":
        return (
            [tuple(part.split(":", 1)) for part in parts]
            if all(":" in part for part in parts)
            else []
        )
    names = _MEMBER_NAMES[container[1]]
    return list(zip(names, parts)) if len(names) == len(parts) else []


def _split_outside_brackets(text: str) -> list[str]:
    """Split on top-level commas, returning ``[]`` if the brackets are unbalanced."""
    parts, open_brackets, start = [], [], 0
    for delimiter in re.finditer(r"[<>(),]", text):
        if delimiter[0] in "<(":
            open_brackets.append(delimiter[0])
        elif delimiter[0] != ",":
            if (
                not open_brackets
                or open_brackets.pop() != _OPENING_BRACKETS[delimiter[0]]
            ):
                return []
        elif not open_brackets:
            parts.append(text[start : delimiter.start()])
            start = delimiter.end()
    return [] if open_brackets else [*parts, text[start:]]
