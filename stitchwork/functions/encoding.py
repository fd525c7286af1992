"""UTF-8 and base64 conversions that return null for malformed input instead of failing the job."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    repeat,
    replace,
    translate,
    try_validate_utf8,
    unbase64,
    when,
)

from stitchwork.functions.text import evaluate_once, char_class

LATIN_1 = "ISO-8859-1"

_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
_IGNORED_CHARS_PATTERN = char_class(
    char for char in map(chr, range(128)) if char not in _BASE64_ALPHABET + "="
)
_VALID_BASE64_PATTERN = rf"\A(?>{char_class(_BASE64_ALPHABET)}*)={{0,2}}\z"

# Matches well-formed UTF-8 sequences of two to four bytes (RFC 3629, section 4).
MULTIBYTE_UTF8_PATTERN = (
    r"[\xc2-\xdf][\x80-\xbf]"
    r"|\xe0[\xa0-\xbf][\x80-\xbf]"
    r"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    r"|\xed[\x80-\x9f][\x80-\xbf]"
    r"|\xf0[\x90-\xbf][\x80-\xbf]{2}"
    r"|[\xf1-\xf3][\x80-\xbf]{3}"
    r"|\xf4[\x80-\x8f][\x80-\xbf]{2}"
)


def from_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def to_base64(data: Column) -> Column:
    """Encode as padded standard base64 on one line. Spark's ``base64`` wraps at 76 characters."""
    return replace(base64(data), lit("\r\n"))


def _decode_base64(symbols: Column) -> Column:
    is_padded = octet_length(symbols) % 4 == 0
    return when(is_padded & symbols.rlike(_VALID_BASE64_PATTERN), unbase64(symbols))


def from_base64(text: Column) -> Column:
    """Decode standard base64 text to bytes.

    ASCII characters outside the base64 alphabet are ignored. Non-ASCII characters or invalid
    padding return null.
    """
    return evaluate_once(
        regexp_replace(text, _IGNORED_CHARS_PATTERN, ""), _decode_base64
    )


def from_any_base64(text: Column) -> Column:
    """Like :func:`from_base64`, but also accepts the URL-safe alphabet and missing padding."""
    normalized = regexp_replace(translate(text, "-_", "+/"), _IGNORED_CHARS_PATTERN, "")
    padded = evaluate_once(
        normalized, lambda s: concat(s, repeat(lit("="), pmod(-length(s), 4)))
    )
    return evaluate_once(padded, _decode_base64)
