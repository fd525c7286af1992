"""Decode and clean raw payload bytes before JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    decode,
    lit,
    regexp_replace,
    replace,
    startswith,
    substr,
    when,
)

from stitchwork.functions.encoding import LATIN_1, from_utf8
from stitchwork.functions.text import WHITESPACE_PATTERN, evaluate_once

# Non-standard null tokens sent by producers, and all literal replacements in the order applied.
NON_JSON_NULLS = ("NULL", "None", "NaN")
REPLACEMENTS = dict.fromkeys(NON_JSON_NULLS, "null") | {"\n": ""}

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def is_plain_json(text: Column) -> Column:
    """Check whether the text starts a JSON object. Any other payload is assumed to be base64."""
    return text.startswith("{") | text.rlike(rf"\A{WHITESPACE_PATTERN}++\{{")


def repair(text: Column) -> Column:
    """Repair malformed JSON: non-standard null tokens, newlines and trailing commas in objects.

    The replacements ignore quoting, so they also modify string values: "Nonesuch" becomes
    "nullsuch". Existing tables rely on this, since it makes "None" an empty value.
    """
    replaced, needs_replacement = text, lit(False)
    for old, new in REPLACEMENTS.items():
        replaced = replace(replaced, lit(old), lit(new))
        needs_replacement |= contains(text, lit(old))
    # Searching is much cheaper than replacing, and most payloads need no replacement.
    return regexp_replace(
        when(needs_replacement, replaced).otherwise(text),
        rf",{WHITESPACE_PATTERN}*+\}}",
        "}",
    )


def remove_array_trailing_commas(text: Column) -> Column:
    """Remove trailing commas in arrays, which :func:`repair` does not handle."""
    return regexp_replace(text, rf",{WHITESPACE_PATTERN}*+\]", "]")


def tolerant_text(payload: Column) -> Column:
    """Strip any byte-order mark and decode the payload as UTF-8, falling back to ISO-8859-1."""
    after_bom = substr(payload, lit(len(_BYTE_ORDER_MARK) + 1))
    without_bom = when(startswith(payload, lit(_BYTE_ORDER_MARK)), after_bom).otherwise(
        payload
    )
    return evaluate_once(
        without_bom, lambda data: coalesce(from_utf8(data), decode(data, LATIN_1))
    )
