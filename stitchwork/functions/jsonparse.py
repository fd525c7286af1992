"""Strict JSON parsing with vectorized Arrow UDFs.

Spark's JSON readers accept trailing garbage, rewrite numbers (``1.0`` as ``1``) and limit nesting
depth. Ciphertext depends on the exact text of a value, so parsing is done here instead. This
module emits *canonical JSON*, which the rest of the library processes with built-in expressions:
no whitespace, keys sorted by code point, integers with their exact digits, other numbers as the
shortest plain decimal of their double, and only the escapes that JSON requires.
"""

import json
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable
from decimal import Decimal
from json.encoder import encode_basestring
from json.scanner import py_make_scanner
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

# Canonical JSON has no raw control characters, so these three markers cannot collide with data.
# Wraps each value that is to be encrypted or decrypted.
SECRET_MARKER = "\x01"
# Appended to an object or array field once all sensitive values in it have been marked.
SEARCHED_MARKER = "\x02"
# Separates a numeric field from its raw literal, which is kept when a double may lose precision.
RAW_NUMBER_MARKER = "\x03"

_STRING_TYPE = StringType()
_PARSED_OBJECT_SCHEMA = (
    StructType()
    .add("is_json", "boolean")
    .add("fields", MapType(_STRING_TYPE, _STRING_TYPE))
)
_LEAF_COUNTS_SCHEMA = ArrayType(
    StructType()
    .add("path", _STRING_TYPE)
    .add("json_type", _STRING_TYPE)
    .add("leaf_count", "long")
    .add("protected_count", "long")
)
_EXACT_DIGITS = 15

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SecretSelector(NamedTuple):
    """Selects the values to encrypt or decrypt: non-null fields listed in ``names``, at any depth,
    and, if ``arrays`` is set, all other non-null scalar array elements."""

    names: frozenset[str] = frozenset()
    arrays: bool = False

    def include(self, name: str | None, value: object) -> bool:
        """Check whether a field, or an array element if ``name`` is None, is selected."""
        if value is None:
            return False
        return (
            self.arrays and type(value) in _SCALAR_SERIALIZERS
            if name is None
            else name in self.names
        )


class _IntLiteral(str):
    """The raw text of an integer literal."""


class _FloatLiteral(str):
    """The raw text of a number literal with a fraction or an exponent."""


def _serialize_float(literal):
    number = float(literal)
    if math.isinf(number):
        return literal
    text = repr(number)
    if "e" in text:
        text = format(Decimal(text), "f")
    return text if "." in text else text + ".0"


_SCALAR_SERIALIZERS = {
    str: encode_basestring,
    _IntLiteral: lambda literal: "0" if literal == "-0" else literal,
    _FloatLiteral: _serialize_float,
    bool: lambda flag: "true" if flag else "false",
    type(None): lambda _: "null",
}
_JSON_TYPE_NAMES = {
    str: "string",
    _IntLiteral: "number",
    _FloatLiteral: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _write(value, buffer, secrets):
    if type(value) in _SCALAR_SERIALIZERS:
        buffer.append(_SCALAR_SERIALIZERS[type(value)](value))
        return
    is_object = type(value) is dict
    children = (
        sorted(value.items()) if is_object else [(None, child) for child in value]
    )
    buffer.append("{" if is_object else "[")
    separator = ""
    for name, child in children:
        buffer.append(
            f"{separator}{encode_basestring(name)}:" if is_object else separator
        )
        if secrets and secrets.include(name, child):
            buffer += SECRET_MARKER, _serialize_json(child), SECRET_MARKER
        else:
            _write(child, buffer, secrets)
        separator = ","
    buffer.append("}" if is_object else "]")


def _serialize_json(value, secrets=None):
    buffer = []
    _write(value, buffer, secrets)
    return "".join(buffer)


def _serialize_float_field(literal):
    text = _serialize_float(literal)
    return (
        text
        if len(literal) <= _EXACT_DIGITS or text == literal
        else text + RAW_NUMBER_MARKER + literal
    )


_FIELD_SERIALIZERS = {**_SCALAR_SERIALIZERS, _FloatLiteral: _serialize_float_field}


def _reject_constant(word):
    raise json.JSONDecodeError("not a JSON value", word, 0)


def _create_decoder():
    return json.JSONDecoder(
        parse_int=_IntLiteral,
        parse_float=_FloatLiteral,
        parse_constant=_reject_constant,
    )


def _apply_to_deeply_nested(text, func):
    """Handle a document too deep for the C scanner; pure Python frames are heap-allocated."""
    decoder = _create_decoder()
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(min(original_limit + 3 * len(text), 2**31 - 1))
    try:
        return func(decoder.decode(text), decoder.decode)
    except json.JSONDecodeError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)


def _escape_surrogates(result):
    """Restore the escape sequences of lone surrogates, which UTF-8 cannot encode."""
    if isinstance(result, str):
        return result.encode("utf-8", "backslashreplace").decode("utf-8")
    if isinstance(result, dict):
        return dict(map(_escape_surrogates, result.items()))
    if isinstance(result, list | tuple):
        return type(result)(map(_escape_surrogates, result))
    return result


def _apply_json_udf(text: Column, func: Callable, return_type: DataType) -> Column:
    """Apply ``func(document, decode)`` to each strict JSON value, returning null for the rest."""
    arrow_type = to_arrow_type(return_type)

    def parse_json(batch: pa.Array) -> pa.Array:
        decode = _create_decoder().decode
        results = []
        for raw_json in batch.to_numpy(zero_copy_only=False):
            try:
                results.append(
                    None if raw_json is None else func(decode(raw_json), decode)
                )
            except json.JSONDecodeError:
                results.append(None)
            except RecursionError:
                results.append(_apply_to_deeply_nested(raw_json, func))
        try:
            return pa.array(results, arrow_type)
        except UnicodeEncodeError:
            return pa.array(_escape_surrogates(results), arrow_type)

    # The UDF is pure; marking it nondeterministic stops Catalyst from inlining it in later filters.
    return arrow_udf(parse_json, return_type).asNondeterministic()(text)


def parse_object(
    text: Column,
    field_names: Iterable[str] | None = None,
    unquote: bool = False,
    secrets: SecretSelector | None = None,
) -> Column:
    """Parse text into ``struct<is_json, fields>``, or null if it is not strict JSON.

    ``fields`` maps each top-level key to its value in canonical JSON, and is null unless the
    document is an object. For duplicate keys, the last value is kept.

    :param field_names: keep only these fields, to avoid serializing and transferring the others
    :param unquote: parse a top-level string again, for producers that double-encode JSON
    :param secrets: values to mark inside objects and arrays, so that the record can be encrypted
        later without being parsed again
    """
    selected_fields = None if field_names is None else frozenset(field_names)

    def serialize_container(name, value):
        if secrets is None or name in secrets.names:
            return _serialize_json(value)
        return _serialize_json(value, secrets) + SEARCHED_MARKER

    def extract_fields(document, decode):
        if unquote and type(document) is str:
            try:
                document = decode(document)
            except json.JSONDecodeError:
                return True, None
        if type(document) is not dict:
            return True, None
        return True, {
            name: (
                serialize(value)
                if (serialize := _FIELD_SERIALIZERS.get(type(value)))
                else serialize_container(name, value)
            )
            for name, value in document.items()
            if selected_fields is None or name in selected_fields
        }

    return _apply_json_udf(text, extract_fields, _PARSED_OBJECT_SCHEMA)


def canonical_json(text: Column, secrets: SecretSelector | None = None) -> Column:
    """Canonicalize JSON text and mark any ``secrets``. Returns null if it is not strict JSON."""
    return _apply_json_udf(
        text, lambda document, _: _serialize_json(document, secrets), _STRING_TYPE
    )


def _with_string_leaves(dtype):
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_string_leaves(dtype.elementType))
    if isinstance(dtype, MapType):
        return MapType(_STRING_TYPE, _with_string_leaves(dtype.valueType))
    return _STRING_TYPE


def _conform_to_type(value, dtype):
    dtype_cls = type(dtype)
    if dtype_cls is StringType:
        return _FIELD_SERIALIZERS.get(type(value), _serialize_json)(value)
    if type(value) is not (list if dtype_cls is ArrayType else dict):
        return None
    if dtype_cls is ArrayType:
        return [_conform_to_type(element, dtype.elementType) for element in value]
    if dtype_cls is MapType:
        return [
            (key, _conform_to_type(item, dtype.valueType))
            for key, item in value.items()
        ]
    return tuple(
        _conform_to_type(value.get(field.name), field.dataType)
        for field in dtype.fields
    )


def parse_nested(text: Column, dtype: DataType) -> Column:
    """Parse JSON into the structs, arrays and maps of ``dtype``, leaving each leaf as JSON text.

    A value whose structure does not match the schema at its position becomes null.
    """
    schema = _with_string_leaves(dtype)
    return _apply_json_udf(
        text, lambda document, _: _conform_to_type(document, schema), schema
    )


def count_leaves(text: Column, secrets: SecretSelector) -> Column:
    """Count an object's total and protected leaf values, grouped by path and JSON type."""

    def count_by_path(document, _):
        if type(document) is not dict:
            return None
        leaf_counts = Counter()
        protected_counts = Counter()
        stack = [(name, name, value, False) for name, value in document.items()]
        while stack:
            path, name, value, is_protected = stack.pop()
            is_protected = is_protected or secrets.include(name, value)
            if type(value) is dict and value:
                stack += [
                    (f"{path}.{key}", key, item, is_protected)
                    for key, item in value.items()
                ]
            elif type(value) is list and value:
                stack += [(path + "[]", None, item, is_protected) for item in value]
            else:
                leaf_counts[path, _JSON_TYPE_NAMES[type(value)]] += 1
                protected_counts[path, _JSON_TYPE_NAMES[type(value)]] += is_protected
        return [
            (*group_key, total, protected_counts[group_key])
            for group_key, total in leaf_counts.items()
        ]

    return _apply_json_udf(text, count_by_path, _LEAF_COUNTS_SCHEMA)
