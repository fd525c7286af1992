"""Target schemas from a warehouse catalogue, a small table with one row per column."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stitchwork.sources.inputs import collect_settings

# Warehouse type names. Any other, such as STRING, TIME or JSON, is stored as text. The catalogue
# lists no members for a RECORD, so it becomes a map that keeps whatever members arrive.
COLUMN_TYPES = {
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BIGNUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampNTZType(),
    "BYTES": BinaryType(),
    "RECORD": MapType(StringType(), StringType()),
}


class TargetColumn(NamedTuple):
    target_name: str
    field_name: str
    field_type: str
    field_mode: str

    @property
    def dtype(self) -> DataType:
        single = COLUMN_TYPES.get(self.field_type, StringType())
        return ArrayType(single) if self.field_mode == "REPEATED" else single


class Catalogue:
    """The columns of every target, in order."""

    def __init__(self, table: DataFrame):
        rows = sorted(
            collect_settings(table),
            key=lambda r: (r.target_name, r.ordinal, r.column_id),
        )
        self.columns = [
            TargetColumn(*(row[name] for name in TargetColumn._fields)) for row in rows
        ]

    def schemas(self) -> dict[str, StructType]:
        """Each target's schema. REQUIRED columns are the ones that are not nullable."""
        schemas: dict[str, StructType] = {}
        for column in self.columns:
            schema = schemas.setdefault(column.target_name, StructType())
            schema.add(column.field_name, column.dtype, column.field_mode != "REQUIRED")
        return schemas

    def field_names(self, target_name: str | None = None) -> list[str]:
        """The names that one target, or any of them, lists."""
        return sorted(
            {c.field_name for c in self.columns if target_name in (None, c.target_name)}
        )

    def each_target(self) -> Column:
        """A generator that repeats a row per target, as ``target_name`` and ``target_fields``."""
        targets = [
            {"target_name": name, "target_fields": schema.names}
            for name, schema in self.schemas().items()
        ]
        layout = "array<struct<target_name:string,target_fields:array<string>>>"
        return inline(from_json(lit(json.dumps(targets)), layout))
