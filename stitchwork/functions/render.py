"""Serialize typed columns to text and canonical JSON.

A value must produce the same text, and therefore the same ciphertext, whether it arrives as JSON
or in a typed column.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    greatest,
    initcap,
    java_method,
    length,
    lit,
    lower,
    map_entries,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from stitchwork.functions.text import inner_text, evaluate_once

NESTED_TYPES = (StructType, ArrayType, MapType)

# Before Java 19, a cast to string can emit more digits than needed; this formatter never does.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def _expand_scientific_notation(text: Column) -> Column:
    sign = regexp_extract(text, "^-?", 0)
    digits = regexp_replace(text, r"0*E.*|[-.]", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    negative_exp_text = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded_digits = rpad(digits, greatest(length(digits), exponent + 2), lit("0"))
    positive_exp_text = overlay(padded_digits, lit("."), exponent + 2, 0)
    return when(
        text.contains("E"),
        concat(
            sign, when(exponent < 0, negative_exp_text).otherwise(positive_exp_text)
        ),
    ).otherwise(lower(replace(text, lit("Infinity"), lit("inf"))))


def double_text(number: Column) -> Column:
    """Format a double as the shortest decimal with a fraction and no exponent, or nan/inf/-inf."""
    shortest_repr = java_method(
        lit(_DOUBLE_FORMATTER_CLASS), lit("toString"), number, lit(True)
    )
    return when(
        number.isNotNull(), evaluate_once(shortest_repr, _expand_scientific_notation)
    )


def format_as_text(value: Column, dtype: DataType) -> Column:
    """Format as text: booleans as True or False, numbers as plain digits, nested types as JSON."""
    if isinstance(dtype, StringType):
        return value
    if isinstance(dtype, BooleanType):
        return initcap(value.cast("string"))
    if isinstance(dtype, DoubleType | FloatType):
        return double_text(value)
    if isinstance(dtype, NESTED_TYPES):
        return when(value.isNotNull(), to_canonical_json(value, dtype))
    return value.cast("string")


def scalar_to_json(value: Column) -> Column:
    """Serialize a scalar with ``to_json``. Call :func:`lowercase_escapes` on the final document."""
    return evaluate_once(to_json(array(value)), inner_text)


def lowercase_escapes(document: Column) -> Column:
    """Lowercase the hex digits of Unicode escapes, as canonical JSON requires."""

    def normalize_escapes(text: Column) -> Column:
        tokens = regexp_extract_all(text, lit(r"(\\u00..|\\.|[^\\]++)"))
        normalized = transform(
            tokens, lambda t: when(t.startswith("\\"), lower(t)).otherwise(t)
        )
        return when(text.contains("\\u00"), array_join(normalized, "")).otherwise(text)

    return evaluate_once(document, normalize_escapes)


def join_json_fragments(prefix: str, fragments: Column, suffix: str) -> Column:
    """Join an array of JSON fragments with commas, wrapped in ``prefix`` and ``suffix``."""
    return concat(lit(prefix), array_join(fragments, ","), lit(suffix))


def map_to_json_object(json_values: Column) -> Column:
    """Build a JSON object from a map of keys to JSON fragments, with keys sorted by code point."""
    fragments = transform(
        sort_array(map_entries(json_values)),
        lambda entry: concat(scalar_to_json(entry["key"]), lit(":"), entry["value"]),
    )
    return join_json_fragments("{", fragments, "}")


def _struct_to_json(value: Column, dtype: StructType) -> Column:
    fields = sorted(dtype, key=lambda field: field.name)
    if all(
        isinstance(f.dataType, StringType | IntegralType | BooleanType) for f in fields
    ):
        sorted_struct = struct(*[value[f.name].alias(f.name) for f in fields])
        return to_json(sorted_struct, {"ignoreNullFields": "false"})
    key_prefixes = [json.dumps(f.name, ensure_ascii=False) + ":" for f in fields]
    fragments = [
        concat(lit(prefix), _value_to_json(value[f.name], f.dataType))
        for prefix, f in zip(key_prefixes, fields)
    ]
    return join_json_fragments("{", array(*fragments), "}")


def _value_to_json(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        text = when(value.isNotNull(), _struct_to_json(value, dtype))
    elif isinstance(dtype, ArrayType):
        text = join_json_fragments(
            "[",
            transform(value, lambda item: _value_to_json(item, dtype.elementType)),
            "]",
        )
    elif isinstance(dtype, MapType):
        json_values = transform_values(
            value, lambda _, item: _value_to_json(item, dtype.valueType)
        )
        text = map_to_json_object(json_values.cast("map<string,string>"))
    elif isinstance(dtype, DoubleType | FloatType):
        text = regexp_replace(double_text(value), "^(nan|-?inf)$", '"$1"')
    else:
        return scalar_to_json(value)
    return coalesce(text, lit("null"))


def to_canonical_json(value: Column, dtype: DataType) -> Column:
    """Serialize a typed value as canonical JSON, including null fields."""
    return lowercase_escapes(_value_to_json(value, dtype))
