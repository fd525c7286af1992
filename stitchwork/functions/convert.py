"""Convert loosely typed values to Spark types. Values that cannot be converted become null.

Spark's casts are both too lenient (``1d``, ``0x1p3``, a bare year) and too strict (``1_000``,
``5/3/2024``), so each converter matches the accepted formats before casting.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stitchwork.functions import fields
from stitchwork.functions.jsonparse import parse_nested
from stitchwork.functions.render import NESTED_TYPES
from stitchwork.functions.text import (
    extract_or_null,
    null_if_blank,
    evaluate_once,
    trimmed_pattern,
)

# Lowercase strings that convert to true. Any other non-blank string converts to false.
TRUE_WORDS = ("true", "1", "yes", "si", "sí")
_FALSE_JSON = ("false", "0", "0.0", "-0.0", "[]", "{}")

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_NUMBER = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_NOT_FINITE = "[+-]?(?i:inf|infinity|nan)"

# Accepted date and time formats. {mm} and the like match two digits; {m} matches one or two.
DATE_LAYOUTS = ("{Y}-{m}-{d}", "{d}-{m}-{Y}", "{d}/{m}/{Y}", "{Y}/{m}/{d}")
_LEGACY_LAYOUTS = ("{Y}-{m}-{d} {H}:{M}:{S}", r"{Y}-{m}-{d}T{H}:{M}:{S}(?:\.{f})?")
_ISO_LAYOUT = (
    "(?:{Y}-{mm}-{dd}|{Y}{mm}{dd})"
    "(?:[T ]{HH}(?::{MM}(?::{SS}(?:[.,]{f}[0-9]*+)?)?|{MM}(?:{SS}(?:[.,]{f}[0-9]*+)?)?)?"
    "(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?"
)
_PART_DIGITS = {"Y": "(?!0000)[0-9]{4}", "f": "[0-9]{1,6}"}
_OFFSET = r"[0-9][T ][0-9:.,]++([+-][0-9:]++)"


def _build_format_regex(formats: Sequence[str], output: str) -> tuple[str, str]:
    """Return a regex for any of the formats and a replacement that rewrites it as ``output``."""
    group_refs = {symbol: [] for symbol in "YmdHMSf"}

    def build_capture_group(match: re.Match) -> str:
        placeholder = match[1]
        group_name = f"{placeholder[0]}{len(group_refs[placeholder[0]])}"
        group_refs[placeholder[0]].append(f"${{{group_name}}}")
        digits = _PART_DIGITS.get(
            placeholder, "[0-9]{2}" if len(placeholder) == 2 else "[0-9]{1,2}"
        )
        return f"(?<{group_name}>{digits})"

    pattern = re.sub(r"\{(\w+)\}", build_capture_group, "|".join(formats))
    replacement = output.format(
        **{symbol: "".join(refs) for symbol, refs in group_refs.items()}
    )
    return pattern, replacement


_DATE, _DATE_OUTPUT = _build_format_regex(DATE_LAYOUTS, "{Y}-{m}-{d}")
_TIME, _TIME_OUTPUT = _build_format_regex(
    (_ISO_LAYOUT, *_LEGACY_LAYOUTS, *DATE_LAYOUTS), "{Y}-{m}-{d} {H}:{M}:{S}.{f}Z"
)


def _extract_number(text: Column) -> Column:
    return replace(extract_or_null(text, trimmed_pattern(_NUMBER)), lit("_"))


def to_long(text: Column) -> Column:
    """Parse a long. Integers are exact; other numbers go via double and truncate toward zero."""

    def cast_to_long(number: Column) -> Column:
        double_value = number.cast("double")
        return when(~number.rlike("[.eE]"), number.try_cast("long")).when(
            double_value < 2.0**63, double_value.try_cast("long")
        )

    return evaluate_once(_extract_number(text), cast_to_long)


def to_double(text: Column) -> Column:
    """Parse to the nearest double. Also accepts inf, infinity and nan, case-insensitively."""
    number = extract_or_null(text, trimmed_pattern(f"{_NUMBER}|{_NOT_FINITE}"))
    return regexp_replace(number, "_|[+-](?=[nN])", "").try_cast("double")


def to_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero to the scale of ``dtype``."""

    def cast_to_decimal(number: Column) -> Column:
        # Rescaling a number such as 1e-999999999 would stall the task.
        underflows = F.abs(number.cast("double")) < 10.0 ** -(dtype.scale + 1)
        return when(underflows, "0").otherwise(number).try_cast(dtype.simpleString())

    return evaluate_once(_extract_number(text), cast_to_decimal)


def to_boolean(text: Column) -> Column:
    """Check whether the lowercased, untrimmed text is in ``TRUE_WORDS``. Blank returns null."""
    return lower(null_if_blank(text)).isin(*TRUE_WORDS)


def to_date(text: Column) -> Column:
    """Parse the date before the first T or space: year-first or day-first, never month-first."""
    date = extract_or_null(text, rf"\A({_DATE})(?:[T ]|\z)")
    return regexp_replace(date, rf"\A(?:{_DATE})\z", _DATE_OUTPUT).try_cast("date")


def _normalize_timestamp_text(text: Column) -> Column:
    """Expand to a full timestamp string labelled as UTC, without applying any offset."""
    matched = extract_or_null(text, trimmed_pattern(_TIME))
    reformatted = regexp_replace(matched, rf"\A(?:{_TIME})\z", _TIME_OUTPUT)
    return regexp_replace(reformatted, "(?<=[ :.])(?![0-9])", "0")


def to_wall_time(text: Column) -> Column:
    """Parse a ``timestamp_ntz``. Any UTC offset is dropped, not applied."""
    return _normalize_timestamp_text(text).try_cast("timestamp_ntz")


def to_instant(text: Column) -> Column:
    """Parse a timestamp. The time defaults to midnight and the offset to UTC."""
    signed_hhmm = rpad(replace(regexp_extract(text, _OFFSET, 1), lit(":")), 5, "0")
    offset = nullif(signed_hhmm, lit("00000"))
    interval = overlay(offset, lit(":"), 4, 0).try_cast("interval hour to minute")
    return _normalize_timestamp_text(text).try_cast("timestamp") - coalesce(
        interval, expr("INTERVAL '0:0' HOUR TO MINUTE")
    )


def from_text(text: Column, dtype: DataType) -> Column:
    """Convert text to a scalar type. Blank text becomes null for every type."""
    match dtype:
        case StringType():
            return null_if_blank(text)
        case BinaryType():
            return null_if_blank(text).cast("binary")
        case BooleanType():
            return to_boolean(text)
        case IntegralType():
            return to_long(text).try_cast(dtype.simpleString())
        case DoubleType() | FloatType():
            return to_double(text).cast(dtype.simpleString())
        case DecimalType():
            return to_decimal(text, dtype)
        case DateType():
            return to_date(text)
        case TimestampType():
            return to_instant(text)
        case TimestampNTZType():
            return to_wall_time(text)
    raise ValueError(f"cannot convert to a column of type {dtype.simpleString()}")


def _convert_nested(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StructType():
            converted_fields = [
                _convert_nested(value[f.name], f.dataType).alias(f.name) for f in dtype
            ]
            return when(value.isNotNull(), struct(*converted_fields))
        case ArrayType():
            return transform(
                value, lambda item: _convert_nested(item, dtype.elementType)
            )
        case MapType():
            return transform_values(
                value, lambda _, item: _convert_nested(item, dtype.valueType)
            )
    return from_json(value, dtype)


def from_json(value: Column, dtype: DataType, text: Column | None = None) -> Column:
    """Convert a record field from canonical JSON to any column type.

    For numeric targets, booleans convert to 1 or 0. For boolean targets, a number, array or object
    is true unless it is zero or empty. Structs and maps accept only JSON objects, and arrays only
    JSON arrays.

    :param text: the field's ``to_text_or_null`` result, if the caller has already computed it
    """
    if isinstance(dtype, NESTED_TYPES):
        return evaluate_once(
            parse_nested(value, dtype), lambda parsed: _convert_nested(parsed, dtype)
        )
    if text is None:
        text = fields.to_text_or_null(value)
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, BooleanType):
        return when(fields.is_string(value), to_boolean(text)).when(
            text.isNotNull(), ~fields.canonical_json(value).isin(*_FALSE_JSON)
        )
    if isinstance(dtype, NumericType):
        text = (
            when(fields.is_string(value), text)
            .when(value == "true", "1")
            .when(value == "false", "0")
            .otherwise(fields.full_precision_json(value))
        )
    return from_text(text, dtype)
