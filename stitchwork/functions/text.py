"""String predicates and small helpers for building column expressions.

Two kinds of missing value are deliberately distinct. *Empty* text never overwrites a value in a
merge. *Blank* text is a superset: blank text that is not empty does overwrite, and all blank text
becomes null during type conversion.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    substring,
    transform,
    when,
)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Strings that merges skip (exact match).
EMPTY_STRINGS = ("", "null")
# Matches blank text after trimming.
BLANK_WORDS_PATTERN = "(?i:null|none)?"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, for use where parameter markers are not supported."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return transform(array(value), func)[0]


def inner_text(text: Column) -> Column:
    """Strip the first and last characters, which must be ASCII."""
    return substring(text.cast("binary"), 2, octet_length(text) - 2).cast("string")


def char_class(characters: Iterable[str]) -> str:
    """Build a regex character class that lists each ASCII character. Java matches a list in one
    lookup but checks ranges one by one, which is several times slower."""
    escaped = (char if char.isalnum() else rf"\x{ord(char):02x}" for char in characters)
    return f"[{''.join(escaped)}]"


def trimmed_pattern(pattern: str) -> str:
    """Build an anchored regex that captures ``pattern`` as group 1, allowing outer whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z"


def extract_or_null(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. No match returns null, distinct from an empty match."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def is_filled(text: Column) -> Column:
    """Check that the text is not "" or "null", which merges skip. Null input returns null."""
    return ~text.isin(*EMPTY_STRINGS)


def is_blank(text: Column) -> Column:
    """Check for "", "null" or "none" after trimming and lowercasing. Null input returns null."""
    return text.rlike(trimmed_pattern(BLANK_WORDS_PATTERN))


def null_if_blank(text: Column) -> Column:
    """Replace blank text with null, leaving any other text unchanged."""
    return when(~is_blank(text), text)
