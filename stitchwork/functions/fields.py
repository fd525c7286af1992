"""Column expressions for schemaless records.

A record is a ``map<string,string>`` from each top-level field name to its value in canonical
JSON, as produced by :func:`stitchwork.functions.jsonparse.parse_object`. The first character of a
value identifies its type, and equal values serialize to equal strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    map_entries,
    map_keys,
    parse_json,
    replace,
    sort_array,
    substring,
    substring_index,
    transform,
    transform_values,
    when,
)

from stitchwork.functions.jsonparse import (
    SECRET_MARKER,
    SEARCHED_MARKER,
    RAW_NUMBER_MARKER,
)
from stitchwork.functions.render import (
    join_json_fragments,
    lowercase_escapes,
    map_to_json_object,
)
from stitchwork.functions.text import (
    BLANK_WORDS_PATTERN,
    EMPTY_STRINGS,
    WHITESPACE_PATTERN,
    inner_text,
    evaluate_once,
    char_class,
)

# Matches whitespace inside a canonical JSON string, where control characters are escaped.
JSON_WHITESPACE_PATTERN = rf"(?:{WHITESPACE_PATTERN}|\\[tnfr]|\\u000b)*+"

_EMPTY_JSON_VALUES = ("null", *(f'"{text}"' for text in EMPTY_STRINGS))
_ESCAPED_CHARS_PATTERN = char_class(['"', "\\", *map(chr, range(0x20))])
_MISSING_VALUE_PATTERN = rf'\A(?:null|"{JSON_WHITESPACE_PATTERN}{BLANK_WORDS_PATTERN}{JSON_WHITESPACE_PATTERN}")\z'


def canonical_json(value: Column) -> Column:
    """Return a field's canonical JSON, without the raw literal kept for high-precision numbers."""
    return substring_index(value, RAW_NUMBER_MARKER, 1)


def full_precision_json(value: Column) -> Column:
    """Return a field's JSON, preserving the original precision of a number."""
    return substring_index(value, RAW_NUMBER_MARKER, -1)


def strip_secret_markers(value: Column) -> Column:
    """Remove the markers that the parser inserts to flag sensitive values."""
    return replace(replace(value, lit(SECRET_MARKER)), lit(SEARCHED_MARKER))


def json_type(value: Column) -> Column:
    """Return the JSON type: null (also if absent), boolean, number, string, array or object."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char == '"', "string")
        .when(value.isNull() | (first_char == "n"), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def is_string(value: Column) -> Column:
    return value.startswith('"')


def is_container(value: Column) -> Column:
    return value.startswith("[") | value.startswith("{")


def is_non_empty(value: Column) -> Column:
    """Check that the value is not JSON null, "" or "null", all of which merges skip."""
    return ~value.isin(*_EMPTY_JSON_VALUES)


def is_missing(value: Column) -> Column:
    """Check whether the value is JSON null or blank text, which convert to null for every type."""
    return value.rlike(_MISSING_VALUE_PATTERN)


def to_text(value: Column) -> Column:
    """Format as text: strings unquoted, booleans as True or False, the rest as canonical JSON."""
    unescaped = when(value.contains("\\"), parse_json(value).cast("string"))
    return (
        when(is_string(value), unescaped.otherwise(inner_text(value)))
        .when(value.isin("true", "false"), initcap(value))
        .when(value != "null", canonical_json(value))
    )


def to_text_or_null(value: Column) -> Column:
    """Like :func:`to_text`, but returns null for blank text as well as JSON null."""
    return when(~is_missing(value), to_text(value))


def nullify_empty_values(record: Column) -> Column:
    """Replace the record's empty values, which merges skip, with null."""
    return transform_values(record, lambda _, value: when(is_non_empty(value), value))


def record_json(record: Column) -> Column:
    """Serialize the record as a canonical JSON object."""
    json_values = transform_values(
        record, lambda _, v: coalesce(canonical_json(v), lit("null"))
    )
    fallback_json = lowercase_escapes(map_to_json_object(json_values))
    # Fast path: most records have no escapes or high-precision numbers, so concatenation suffices.
    quote = lit('"')
    colon = lit('":')
    null = lit("null")
    fragments = transform(
        sort_array(map_entries(record)),
        lambda entry: concat(
            quote, entry["key"], colon, coalesce(entry["value"], null)
        ),
    )
    keys_need_escaping = array_join(map_keys(record), "").rlike(_ESCAPED_CHARS_PATTERN)
    return evaluate_once(
        join_json_fragments("{", fragments, "}"),
        lambda text: when(
            keys_need_escaping
            | text.contains(RAW_NUMBER_MARKER)
            | text.contains("\\u"),
            fallback_json,
        ).otherwise(text),
    )
