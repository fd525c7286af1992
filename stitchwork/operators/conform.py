"""Conforms rows to a target table's schema. That schema is authoritative; nothing is inferred."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    isnull,
    lit,
    nullif,
    regexp_replace,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from stitchwork.functions import convert, fields
from stitchwork.functions.jsonparse import canonical_json
from stitchwork.functions.render import NESTED_TYPES, to_canonical_json
from stitchwork.functions.text import named, null_if_blank
from stitchwork.functions.times import to_local_time

# Payload fields that hold message metadata rather than quote data. They are never stored.
CONTROL_FIELDS = ("event", "timestamp")


@dataclass(frozen=True)
class ProcessingTimestamp:
    """The audit column that records when a row was processed, as local time in ``zone``.

    :param clock: a fixed timestamp for reproducible runs; defaults to the time of each batch
    """

    column: str = "processDatetime"
    zone: str = "America/Santiago"
    clock: datetime | None = None

    def value(self, dtype: DataType) -> Column:
        now = current_timestamp() if self.clock is None else lit(self.clock)
        if isinstance(dtype, TimestampType):
            return now
        return to_local_time(now, self.zone).cast(dtype.simpleString())


def payload_fields(
    schema: StructType, stamp: ProcessingTimestamp, overrides: Iterable[str] = ()
) -> list[str]:
    """Return the target columns that are populated from payload fields."""
    excluded = {*CONTROL_FIELDS, stamp.column, *overrides}
    return [name for name in schema.names if name not in excluded]


class RecordConformer:
    """Converts rows with a ``record`` column to a target schema. Build it once and reuse it.

    Fields are matched to columns by exact name. Missing, blank or unconvertible values become null
    without dropping the row. Control fields stay null, and the processing timestamp is never read
    from the payload.

    :param overrides: expressions for columns not read from the record, such as session bounds
    """

    def __init__(
        self,
        schema: StructType,
        overrides: Mapping[str, Column] | None = None,
        stamp: ProcessingTimestamp = ProcessingTimestamp(),
    ):
        self.schema = schema
        overrides = overrides or {}
        self.fields = payload_fields(schema, stamp, overrides)
        record, texts = col("record"), col("_texts")

        def build_column(name: str, dtype: DataType) -> Column:
            if name in self.fields:
                value, text = (
                    try_element_at(map_col, lit(name)) for map_col in (record, texts)
                )
                return convert.from_json(value, dtype, text)
            if name == stamp.column:
                return stamp.value(dtype)
            return overrides.get(name, lit(None)).cast(dtype)

        self._texts = transform_values(
            record, lambda _, value: fields.to_text_or_null(value)
        )
        self._columns = [build_column(f.name, f.dataType).alias(f.name) for f in schema]

    def __call__(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        return df.withColumn("_texts", self._texts).select(*self._columns, *extra_cols)


class ColumnConformer:
    """Converts a DataFrame's columns to a target schema, dropping those not in the schema."""

    def __init__(
        self, schema: StructType, stamp: ProcessingTimestamp = ProcessingTimestamp()
    ):
        self._schema = schema
        self._stamp = stamp
        self._column = cache(self._convert)

    def _convert(self, name: str, source_type: DataType | None) -> Column:
        target_type = self._schema[name].dataType
        if name == self._stamp.column:
            value = self._stamp.value(target_type)
        elif source_type is None or name in CONTROL_FIELDS:
            value = lit(None).cast(target_type)
        elif source_type == target_type and not isinstance(target_type, StringType):
            value = named(name)
        elif isinstance(source_type, StringType) and not isinstance(
            target_type, NESTED_TYPES
        ):
            value = convert.from_text(named(name), target_type)
        else:
            value = convert.from_json(
                to_canonical_json(named(name), source_type), target_type
            )
        return value.alias(name)

    def __call__(self, df: DataFrame) -> DataFrame:
        source_types = {field.name: field.dataType for field in df.schema}
        return df.select(
            [self._column(name, source_types.get(name)) for name in self._schema.names]
        )


def disambiguate_column_names(schema: StructType) -> StructType:
    """Return the schema with a numeric suffix on column names that collide case-insensitively."""
    seen, renamed_schema = set(), StructType()
    for field in schema:
        candidates = chain(
            [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
        )
        name = next(name for name in candidates if name.lower() not in seen)
        seen.add(name.lower())
        renamed_schema.add(name, field.dataType, field.nullable)
    return renamed_schema


def missing_required_columns(schema: StructType) -> Column:
    """Return the comma-separated names of non-nullable columns that are null, or null if none are.

    Input rows must use the column names from :func:`disambiguate_column_names`.
    """
    columns = zip(schema, disambiguate_column_names(schema).names)
    required = sorted(
        (field.name, stored_name)
        for field, stored_name in columns
        if not field.nullable
    )
    null_checks = [
        when(isnull(named(stored_name)), name) for name, stored_name in required
    ]
    missing = concat_ws(",", *null_checks)
    return nullif(missing, lit(""))


def nullify_blanks(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace blank strings in the given columns with null."""
    return df.withColumns({name: null_if_blank(named(name)) for name in columns})


def blank_json_nulls(document: Column) -> Column:
    """Return canonical JSON with nulls and "null" strings replaced by "", or null if unparsable.

    The whole word null is matched case-insensitively, so an unquoted NULL still parses.
    """
    word_chars = r"\p{L}\p{N}_"
    normalized = regexp_replace(
        document, rf"(\A|[^{word_chars}])(?i:null)(?![{word_chars}])", "$1null"
    )
    null_pattern = rf'null|"{fields.JSON_WHITESPACE_PATTERN}(?i:null){fields.JSON_WHITESPACE_PATTERN}"(?!:)'
    string_pattern = r'"((?:[^"\\]++|\\.)*+)"'
    return regexp_replace(
        canonical_json(normalized), f"{null_pattern}|{string_pattern}", '"$1"'
    )
