"""Strict JSON object parsing that runs entirely in the JVM.

``from_json`` alone is too lenient for financial data: it ignores text after the closing brace and keeps both
entries of a duplicate key. Input is therefore validated against the JSON grammar (RFC 8259) first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

# JSON serialization options that preserve null fields and microsecond precision.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf"({_NUMBER}|{_STRING}|true|false|null){_SPACE}"
_MEMBER = rf"({_STRING}){_SPACE}:{_SPACE}{_SCALAR}"
_FLAT_OBJECT = rf"\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}"
_FLAT_LIST = rf"\[{_SPACE}(?:{_SCALAR}(?:,{_SPACE}{_SCALAR})*+)?+\]"
_FLAT = f"(?:{_FLAT_OBJECT}|{_FLAT_LIST})"
# Matches the next flat array or object, skipping strings and the root object. Group 1 captures the preceding text.
_NEXT_INNERMOST_CONTAINER = (
    rf'\G((?:\A{_SPACE}\{{|{_STRING}|[^"\[{{]++|(?!{_FLAT})[\[{{])*+){_FLAT}'
)


def nullify_nested_json(text: Column) -> Column:
    """Replace each well-formed array or object nested in a JSON object with null, innermost first."""
    bracket_count = length(text) - length(translate(text, "[{", ""))

    def nullify_innermost(acc: Column, _: Column) -> Column:
        next_acc = array(
            acc[1], regexp_replace(acc[1], _NEXT_INNERMOST_CONTAINER, "$1 null ")
        )
        return when(acc[0] == acc[1], acc).otherwise(next_acc)

    initial = array(lit(None), text)
    return aggregate(
        array_repeat(lit(0), bracket_count - 1),
        initial,
        nullify_innermost,
        lambda acc: acc[1],
    )


def parse_integer_entries(text: Column) -> Column:
    """Parse a flat JSON object into sorted ``(key, position, value)`` entries, keeping duplicate keys.

    Values that are not plain 64-bit integer literals become null. Returns null instead of an array if
    the input is not a flat object.
    """
    quoted_keys = regexp_extract_all(text, lit(_MEMBER), 1)
    keys = from_json(
        concat(lit("["), array_join(quoted_keys, ","), lit("]")), "array<string>"
    )
    members = arrays_zip(
        keys.alias("key"), regexp_extract_all(text, lit(_MEMBER), 2).alias("text")
    )

    def build_entry(member: Column, position: Column) -> Column:
        value = member["text"].try_cast("long")
        return struct(
            member["key"].alias("key"), position.alias("position"), value.alias("value")
        )

    return when(
        text.rlike(rf"\A{_SPACE}{_FLAT_OBJECT}{_SPACE}\z"),
        sort_array(transform(members, build_entry)),
    )


def keep_last_per_key(entries: Column) -> Column:
    """Deduplicate sorted entries by key, keeping the last occurrence."""
    return F.filter(
        entries,
        lambda entry, index: ~get(entries, index + 1)["key"].eqNullSafe(entry["key"]),
    )
