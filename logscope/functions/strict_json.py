"""Strict parsing of JSON objects whose key naming varies between producers.

On its own, ``from_json`` matches keys case-sensitively, reads ``5`` and ``"5"`` alike and ignores trailing text.
Two preprocessing steps make it strict without leaving the JVM:

* A space is inserted after every quote. Outside a string it is ignored; inside, it acts as a *string marker*, so a
  value parsed as text still carries its JSON type.
* A sentinel object with an unmarked key is appended. No input can forge it, and it is the second element only if
  the input is exactly one value.

:func:`read_object` returns *raw* members. The ``as_*`` functions convert them to typed values, or to null if the
member is absent, null or of another type. Each step is a separate projection, so it is evaluated once per row.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    element_at,
    find_in_set,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from logscope.functions.evaluation import with_column_no_pushdown
from logscope.functions.text import ascii_lower, replace_literals

_STRING_MARKER = " "
_ABSENT = "absent"
_WRAPPER_SCHEMA = "items array<map<string,string>>, malformed string"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


class Field(NamedTuple):
    """A field specification: its ``as_*`` converter, whether JSON null is allowed, and its default if absent."""

    convert: Callable[[Column], Column]
    nullable: bool = True
    default: str | float | list | None = None


def parse_typed_object(
    df: DataFrame, name: str, text: Column, fields: Mapping[str, Field]
) -> DataFrame:
    """Add a struct of typed ``fields``. It is null unless ``text`` is exactly one JSON object with matching types."""
    raw, typed = col("_raw"), col(name)
    converted = read_object(df, "_raw", text, list(fields)).withColumn(
        name,
        struct(*(field.convert(raw[key]).alias(key) for key, field in fields.items())),
    )
    is_valid, values = raw.isNotNull(), []
    for key, field in fields.items():
        is_absent, value = raw[key] == _ABSENT, typed[key]
        is_valid &= value.isNotNull() | (
            is_absent | raw[key].isNull() if field.nullable else is_absent
        )
        if field.default is not None:
            value = when(is_absent, lit(field.default)).otherwise(value)
        values.append(value.alias(key))
    return with_column_no_pushdown(
        converted, name, when(is_valid, struct(*values))
    ).drop("_raw")


def read_object(
    df: DataFrame,
    name: str,
    text: Column,
    keys: Sequence[str],
    *,
    ignore_underscores: bool = True,
) -> DataFrame:
    """Add a struct with the raw member for each of ``keys``. It is null unless ``text`` is exactly one JSON object.

    Keys match case-insensitively, duplicate keys resolve to the last value and unknown keys are ignored.
    """
    # Rewrite escaped backslashes and quotes as Unicode escapes, so every remaining quote delimits a string.
    normalized = when(
        text.contains("\\"),
        replace_literals(text, {r"\\": r"\u005c", r"\"": r"\u0022"}),
    ).otherwise(text)
    wrapped = concat(
        lit('{"items":['),
        replace_literals(normalized, {'"': f'"{_STRING_MARKER}'}),
        lit(',{"end":null}]}'),
    )
    parsed = df.withColumn(name, from_json(wrapped, _WRAPPER_SCHEMA, _PARSER_OPTIONS))
    items = col(name)["items"]
    is_well_formed = col(name)["malformed"].isNull() & map_contains_key(
        get(items, 1), "end"
    )
    return _extract_keys(
        parsed, name, when(is_well_formed, get(items, 0)), keys, ignore_underscores
    )


def read_inner_object(
    df: DataFrame,
    name: str,
    raw: Column,
    keys: Sequence[str],
    *,
    ignore_underscores: bool = True,
) -> DataFrame:
    """Like :func:`read_object`, but for a raw member that holds a nested object."""
    members = when(raw.startswith("{"), from_json(raw, "map<string,string>"))
    return _extract_keys(df, name, members, keys, ignore_underscores)


def as_string(raw: Column) -> Column:
    """Return the value of a JSON string. The marker is stripped as a byte to avoid scanning the characters."""
    return when(
        raw.startswith(_STRING_MARKER),
        substr(raw.cast("binary"), lit(2)).cast("string"),
    )


def as_int32(raw: Column) -> Column:
    """Parse an integer literal that fits in 32 bits as a long. ``40.0`` and ``4e1`` are not integer literals."""
    return when(_is_non_string_literal(raw), raw.try_cast("int")).cast("long")


def as_number(raw: Column) -> Column:
    """Parse any JSON number as a double. The JSON parser returns out-of-range numbers as a quoted infinity."""
    return when(_is_non_string_literal(raw), btrim(raw, lit('"')).try_cast("double"))


def as_strings(raw: Column) -> Column:
    """Parse a JSON array that contains only strings and nulls."""
    items = when(raw.startswith("["), from_json(raw, "array<string>"))
    return when(
        forall(items, lambda item: item.isNull() | item.startswith(_STRING_MARKER)),
        transform(items, as_string),
    )


def _is_non_string_literal(raw: Column) -> Column:
    return ~raw.startswith(_STRING_MARKER) & (raw != _ABSENT)


def _extract_keys(
    df: DataFrame,
    name: str,
    members: Column,
    keys: Sequence[str],
    ignore_underscores: bool,
) -> DataFrame:
    """Add a struct with ``keys`` from the parsed map ``members``, which preserves duplicate keys and their order.

    The map's keys are normalized together, as a single comma-separated list in reverse order.
    """
    replacements = {"_": ""} if ignore_underscores else {}
    reversed_keys = reverse(map_keys(name))
    sanitized_keys = transform(
        reversed_keys, lambda key: replace_literals(key, {",": ";"})
    )
    joined_keys = concat_ws(
        ",",
        when(concat_ws("", reversed_keys).contains(","), sanitized_keys).otherwise(
            reversed_keys
        ),
    )

    def get_member(key: str) -> Column:
        reverse_index = find_in_set(
            lit(_STRING_MARKER + key.translate(str.maketrans(replacements)).lower()),
            "_names",
        )
        return (
            when(reverse_index == 0, _ABSENT)
            .otherwise(element_at(map_values(name), -reverse_index))
            .alias(key)
        )

    return (
        df.withColumn(name, members)
        .withColumn("_names", ascii_lower(replace_literals(joined_keys, replacements)))
        .withColumn(name, when(isnotnull(name), struct(*map(get_member, keys))))
        .drop("_names")
    )
