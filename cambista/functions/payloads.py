"""Parsing and serialization of JSON payloads."""

import secrets
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cambista.functions.columns import ColumnOrName, as_column

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
# Producers can't know this nonce, so a payload can't forge the end of its parsing envelope.
_ENVELOPE_NONCE = secrets.randbits(63)

_NON_FINITE = "NaN|-?Infinity"
_NUMBER_START = r"[-\dNI]"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARK = "s"

# The capture groups hold the part of each token that `outline` preserves.
_STRUCTURE_TOKEN = "|".join(
    (
        r'(")[^"\\\x00-\x1f]*+(")(?!\s*+:)',  # plain string value: keep the quotes
        r'("(?:[^"\\]++|\\.)*+"?)',  # key or any other string: keep everything
        r"(?<=[:,\[\s])([1-9])\d*+(?:\.\d++)?(?=[,\]}\s])",  # plain number: keep the first digit
    )
)


def parse_json(
    text: ColumnOrName, schema: str, quoted_non_finite: bool = True
) -> Column:
    """Parse a JSON object against `schema`, a DDL list of strings, doubles and structs of those.

    Returns null unless the text is exactly one complete object. Missing or mistyped fields become
    null without affecting other fields, and duplicate keys resolve to the last value. NaN and
    Infinity parse as numbers, including when quoted if `quoted_non_finite` is set.
    A field name must have the same type everywhere it appears in the schema.
    """
    number_pattern = (
        f'{_NUMBER_START}|"(?:{_NON_FINITE})"' if quoted_non_finite else _NUMBER_START
    )
    if mismatch_pattern := "|".join(
        _type_mismatch_patterns(StructType.fromDDL(schema), number_pattern)
    ):
        # Spark skips mistyped values, so a duplicate key would retain its earlier value.
        # Set the field to null explicitly and move the mistyped value under an empty key.
        text = F.regexp_replace(text, f'"(?:{mismatch_pattern})', '$0null,"":')
    return _parse_object(text, f"STRUCT<{schema}>")


def _type_mismatch_patterns(schema: StructType, number_pattern: str) -> Iterator[str]:
    """Yield regexes matching a key (escaped or not) and its colon before a mistyped value."""
    for field in schema:
        key_pattern = "".join(
            rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in field.name
        )
        if isinstance(field.dataType, StructType):
            yield rf'{key_pattern}"\s*+:(?!\s*+\{{)'
            yield from _type_mismatch_patterns(field.dataType, number_pattern)
        elif isinstance(field.dataType, DoubleType):
            yield rf'{key_pattern}"\s*+:(?!\s*+(?:{number_pattern}))'


def _parse_object(text: ColumnOrName, data_type: str) -> Column:
    # Spark accepts +INF, -INF and +Infinity as numbers. Escaping the I correctly makes them syntax
    # errors, without changing how they decode inside a string.
    for token in ("+I", "-INF"):
        text = F.replace(text, F.lit(token), F.lit(token.replace("I", r"\u0049")))
    # from_json ignores trailing content and treats truncated input as an empty object. Wrapping
    # the payload in an envelope lets us validate and parse it in a single pass.
    envelope = F.from_json(
        F.concat(F.lit('{"found":['), text, F.lit(f'],"seal":{_ENVELOPE_NONCE}}}')),
        f"found ARRAY<{data_type}>, seal BIGINT, fault STRING",
        _STRICT_JSON,
    )
    # Bind the envelope to a lambda argument so it is parsed once rather than at every reference.
    return F.transform(F.array(envelope), _extract_single_value)[0]


def _extract_single_value(envelope: Column) -> Column:
    is_valid = (envelope["seal"] == _ENVELOPE_NONCE) & envelope["fault"].isNull()
    return F.when(
        is_valid & (F.array_size(envelope["found"]) == 1), F.get(envelope["found"], 0)
    )


def format_json(record: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def outline(text: ColumnOrName) -> Column:
    """Reduce plain JSON values to placeholders so that payloads can be grouped by structure.

    Preserves keys, value types and any syntax errors.
    """
    return F.regexp_replace(text, _STRUCTURE_TOKEN, "$1$2$3$4")


def parse_object_fields(text: ColumnOrName) -> Column:
    """Parse a JSON object with an unknown schema into a map; return null for any other input.

    Keys and string values are tagged with a one-letter prefix to distinguish ``"1.5"`` from
    ``1.5``. Read the map with `field_value` and `field_types`.
    """
    tagged_json = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARK}$1"')
    return _parse_object(tagged_json, "MAP<STRING, STRING>")


def field_value(fields: ColumnOrName, name: str, any_case: bool = False) -> Column:
    """Return the last tagged value for the key `name`.

    Decode it with `object_value`, `text_value` or `number_value`. With `any_case`, fall back to an
    ASCII case-insensitive match if the exact key is missing.
    """
    fields, name = as_column(fields), _STRING_MARK + name
    if not any_case:
        return _last_value(fields, F.lit(name))
    matching_keys = F.filter(
        F.map_keys(fields), lambda key: key.rlike(rf"(?i)\A\Q{name}\E\z")
    )
    fallback = F.try_element_at(matching_keys, F.lit(-1))
    return _last_value(
        fields, F.when(F.map_contains_key(fields, name), name).otherwise(fallback)
    )


def object_value(value: Column) -> Column:
    """Parse a tagged value into a map of fields; return null if it is not an object."""
    return F.when(value.startswith("{"), F.from_json(value, "MAP<STRING, STRING>"))


def text_value(value: Column) -> Column:
    """Decode a tagged value as a string, with the same semantics as `parse_json`."""
    as_json = F.regexp_replace(value, f'"{_STRING_MARK}{_STRING_TOKEN[1:]}', '"$1"')
    return F.when(value.startswith(_STRING_MARK), F.substr(value, F.lit(2))).otherwise(
        as_json
    )


def number_value(value: Column) -> Column:
    """Decode a tagged value as a double, with the same semantics as `parse_json`."""
    # Spark puts quotes around a bare NaN or Infinity when it reads a value as text.
    non_finite_pattern = rf'\A(?:"({_NON_FINITE})"|{_STRING_MARK}({_NON_FINITE}))\z'
    return F.regexp_replace(value, non_finite_pattern, "$1$2").try_cast("double")


def field_types(fields: ColumnOrName, prefix: str = "") -> Column:
    """Return an array with the `field_name` and `json_type` of each distinct key in `fields`."""
    fields = as_column(fields)
    return F.transform(
        F.array_distinct(F.map_keys(fields)),
        lambda name: F.struct(
            F.concat(F.lit(prefix), F.substr(name, F.lit(2))).alias("field_name"),
            _json_type(_last_value(fields, name)).alias("json_type"),
        ),
    )


def _last_value(fields: Column, name: Column) -> Column:
    # A parsed map retains duplicate keys, and a plain lookup would return the first value.
    reverse_position = F.array_position(F.reverse(F.map_keys(fields)), name).cast("int")
    return F.get(F.map_values(fields), F.size(fields) - reverse_position)


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARK), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
