"""Strict parsing of documents that must be a JSON array of objects.

Each function returns null for any other document, including a valid array with trailing content.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from caselake.functions.columns import ColumnLike

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document_"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_INEXACT_NUMBER = r"-?\d++[.eE][-+.eE\d]*+|-0"
_HAS_INEXACT_VALUE = rf'"\s*+:\s*+(?:{_INEXACT_NUMBER})'
_STRING_MAP_TYPE = MapType(StringType(), StringType())

# Maps a value's first character to its JSON type. Strings are prefixed with "s" before parsing.
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_objects(document: ColumnLike) -> Column:
    """Parse each object into a string map, decoding strings and keeping other values as JSON."""

    def restore_numbers(obj: Column, quoted_obj: Column) -> Column:
        return F.transform_values(
            obj, lambda name, value: _replace_if_scalar(value, quoted_obj[name])
        )

    return _parse_preserving_numbers(document, _STRING_MAP_TYPE, restore_numbers)


def parse_json_records(
    document: ColumnLike, string_fields: Sequence[str], typed_fields: StructType
) -> Column:
    """Parse each object into a struct.

    `string_fields` are parsed as in `parse_json_objects`; `typed_fields` use their declared types.
    """

    def restore_numbers(obj: Column, quoted_obj: Column) -> Column:
        string_cols = [
            _replace_if_scalar(obj[name], quoted_obj[name]).alias(name)
            for name in string_fields
        ]
        return F.struct(
            *string_cols,
            *(obj[name].alias(name) for name in (_END_SENTINEL, *typed_fields.names)),
        )

    return _parse_preserving_numbers(
        document,
        StructType([*_build_string_schema(*string_fields), *typed_fields]),
        restore_numbers,
    )


def json_object_count(document: ColumnLike) -> Column:
    """Count the objects. Values are validated but discarded, which is much cheaper."""
    return F.array_size(_parse_strict(document, _build_string_schema()))


def json_field_types(document: ColumnLike) -> Column:
    """Return each object's distinct fields as (field, json_type). JSON nulls get a null type."""
    tagged_objects = _parse_strict(
        F.regexp_replace(document, _STRING_TOKEN, '"s$1"'), _STRING_MAP_TYPE
    )

    def describe_field(name: Column, value: Column) -> Column:
        field = F.substr(name, F.lit(2))
        return F.struct(
            field.alias("field"), _infer_json_type(value).alias("json_type")
        )

    def describe_fields(obj: Column) -> Column:
        names = F.array_distinct(F.map_keys(obj))
        by_position = F.zip_with(F.map_keys(obj), F.map_values(obj), describe_field)
        # Map lookups by key are slow, so use them only for objects with duplicate keys.
        by_key = F.transform(names, lambda name: describe_field(name, obj[name]))
        return F.when(F.size(names) == F.size(obj), by_position).otherwise(by_key)

    return F.transform(tagged_objects, describe_fields)


def _build_string_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*names, _END_SENTINEL)]
    )


def _parse_preserving_numbers(
    document: ColumnLike,
    object_type: DataType,
    restore_numbers: Callable[[Column, Column], Column],
) -> Column:
    """Parse a document, preserving the original text of numeric values.

    `from_json` converts numbers to strings via a double, so 1e2 becomes 100.0. Affected documents
    are parsed again with those numbers quoted, and `restore_numbers` merges each pair of objects.
    """
    quoted_document = F.regexp_replace(
        document, f"{_STRING_TOKEN}|({_INEXACT_NUMBER})", '"$1$2"'
    )
    has_inexact_number = F.rlike(document, F.lit(_HAS_INEXACT_VALUE))
    versions = F.when(has_inexact_number, F.array(document, quoted_document)).otherwise(
        F.array(document)
    )

    def merge_results(results: Column) -> Column:
        restored = F.zip_with(results[0], results[1], restore_numbers)
        return F.when(F.size(results) == 2, restored).otherwise(results[0])

    parsed = F.transform(versions, lambda version: _parse_strict(version, object_type))
    return F.get(F.transform(F.array(parsed), merge_results), 0)


def _replace_if_scalar(value: Column, replacement: Column) -> Column:
    return F.when(value.startswith("{") | value.startswith("["), value).otherwise(
        replacement
    )


def _parse_strict(document: ColumnLike, object_type: DataType) -> Column:
    """Parse a JSON array of objects, returning null if it is malformed or has trailing content.

    `from_json` stops after the first value, so a sentinel is appended before parsing. If the
    sentinel is not the second parsed element, the document had trailing content.
    """
    with_sentinel = F.concat(
        F.lit("["), document, F.lit(f',[{{"{_END_SENTINEL}":0}}]]')
    )
    parsed = F.from_json(
        with_sentinel, ArrayType(ArrayType(object_type)), _STRICT_JSON_OPTIONS
    )

    def is_fully_parsed(pair: Column) -> Column:
        has_sentinel = F.get(F.get(pair, 1), 0)[_END_SENTINEL].isNotNull()
        return has_sentinel & F.forall(F.get(pair, 0), lambda obj: obj.isNotNull())

    # Validate inside a lambda so the document is parsed once, regardless of optimizer inlining.
    return F.get(F.get(F.filter(F.array(parsed), is_fully_parsed), 0), 0)


def _infer_json_type(tagged_value: Column) -> Column:
    json_type = F.when(tagged_value.isNull(), None)
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(tagged_value.startswith(prefix), type_name)
    return json_type.otherwise("number")
