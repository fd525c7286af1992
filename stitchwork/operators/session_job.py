"""Session job configuration and the transforms from raw messages to target rows.

Step order affects the result: raw values are merged first, then encrypted, and only then
converted to the target types. Batch and streaming runs share all of this logic.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    nullif,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from stitchwork.functions import convert, fields
from stitchwork.functions.jsonparse import parse_object
from stitchwork.functions.render import NESTED_TYPES
from stitchwork.functions.text import named
from stitchwork.functions.times import utc_date
from stitchwork.operators import records
from stitchwork.operators.conform import (
    RecordConformer,
    ProcessingTimestamp,
    payload_fields,
)
from stitchwork.operators.merge import (
    EVENT_COUNT,
    DynamicSchemaMerge,
    merge_known_fields,
)
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.sessions import (
    DATE,
    DEFAULT_GAP_SECONDS,
    END,
    START,
    SessionConfig,
)

RECORD_JSON = "record_json"
ATTRIBUTES_JSON = "attributes_json"
WITHHELD_FIELDS = "withheld_fields"
AUDIT_SCHEMA = (
    StructType()
    .add("key", "string")
    .add(START, "timestamp")
    .add(END, "timestamp")
    .add("audit_json", "string")
)


@dataclass(frozen=True)
class SessionJob:
    """Configuration and transforms that determine the job's output rows.

    In addition to payload fields, a target schema may declare ``session_start``, ``session_end``,
    ``session_date``, ``event_count`` and ``withheld_fields``, which the job populates.
    ``withheld_fields`` lists the fields set to null because the cipher cannot encrypt them; they
    are never written in plaintext.

    :param repairs: repair malformed JSON before parsing
    :param untyped: keep every field and write the full record to ``record_json``
    :param attributes: if not None, also merge message attributes. All attributes are written to
        ``attributes_json``, and each listed attribute also to a column of the same name.
    :param constants: literal values for run metadata columns, such as a run number
    :param number_field: column to populate with the ``seq`` of each session's last message
    """

    protection: EncryptionPolicy
    key_field: str = records.DEFAULT_KEY_FIELD
    gap_seconds: int = DEFAULT_GAP_SECONDS
    stamp: ProcessingTimestamp = ProcessingTimestamp()
    repairs: bool = True
    untyped: bool = False
    attributes: tuple[str, ...] | None = None
    constants: Mapping[str, object] = field(default_factory=dict)
    number_field: str | None = None

    def __post_init__(self):
        if not self.key_field or self.gap_seconds < 1:
            raise ValueError(
                "the job needs a key field and a gap of at least one second"
            )

    @property
    def rule(self) -> SessionConfig:
        return SessionConfig("key", self.gap_seconds)

    @property
    def has_open_fields(self) -> bool:
        """Whether the job merges dynamic fields that are not declared in any schema."""
        return self.untyped or self.attributes is not None

    def untyped_schema(self) -> StructType:
        """Return the output schema of an untyped job."""
        schema = StructType().add(self.key_field, "string")
        return (
            schema.add(START, "timestamp")
            .add(END, "timestamp")
            .add(RECORD_JSON, "string")
        )

    def _own_columns(self) -> list[str]:
        names = [START, END, DATE, EVENT_COUNT, WITHHELD_FIELDS, *self.constants]
        names += [RECORD_JSON] if self.untyped else []
        return (
            names
            if self.attributes is None
            else [*names, ATTRIBUTES_JSON, *self.attributes]
        )

    def fields_for(self, *schemas: StructType) -> list[str] | None:
        """Return the payload fields required by the target schemas, or None if all are required."""
        if self.untyped:
            return None
        required_fields = (
            payload_fields(schema, self.stamp, self._own_columns())
            for schema in schemas
        )
        return sorted({self.key_field}.union(*required_fields))

    def _fits_key_column(self, dtype: DataType) -> Column:
        """Check whether the key may be convertible to ``dtype``.

        "True" and "False" always pass, because their conversion depends on the merged value's type.
        """
        key = col(self.rule.key)
        return key.isin("True", "False") | isnotnull(convert.from_text(key, dtype))

    def classify(
        self,
        messages: DataFrame,
        names: Iterable[str] | None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Parse messages and set ``reason`` on those the job rejects.

        :param schema: the target schema. Keys not convertible to its key column's type are rejected.
        """
        classified_df = records.classify(
            messages,
            names,
            self.key_field,
            self.repairs,
            secrets=self.protection.secrets,
        )
        unconvertible_reason = lit(records.UNCONVERTIBLE_KEY)
        if self.untyped:
            return classified_df.withColumn(
                "reason", nullif("reason", unconvertible_reason)
            )
        key_type = schema[self.key_field].dataType if schema else StringType()
        if isinstance(key_type, (StringType, *NESTED_TYPES)):
            return classified_df
        type_mismatch_reason = when(
            ~self._fits_key_column(key_type), unconvertible_reason
        )
        return classified_df.withColumn(
            "reason", coalesce("reason", type_mismatch_reason)
        )

    def usable_records(
        self,
        messages: DataFrame,
        names: Iterable[str] | None,
        schema: StructType | None = None,
        any_key: bool = False,
    ) -> DataFrame:
        """Return records with a valid key, dropping placeholder keys before they can skew a shuffle.

        :param any_key: keep every record with a non-null key
        """
        predicate = "key IS NOT NULL" if any_key else "reason IS NULL"
        valid_df = self.classify(messages, names, schema).filter(predicate)
        if self.number_field:
            other_fields = map_filter(
                "record", lambda name, _: name != self.number_field
            )
            seq_entry = create_map(
                lit(self.number_field), col(self.rule.order).cast("string")
            )
            valid_df = valid_df.withColumn(
                "record", map_concat(other_fields, seq_entry)
            )
        return (
            valid_df
            if self.attributes is None
            else records.attributes_as_record(valid_df)
        )

    @property
    def record_columns(self) -> list[str]:
        return ["record"] if self.attributes is None else ["record", "attributes"]

    def merge(self, messages: DataFrame, *schemas: StructType) -> DataFrame:
        """Merge a batch of messages into unencrypted sessions, regardless of lateness."""
        names = self.fields_for(*schemas)
        return self._merge_records(self.usable_records(messages, names), names)

    def _merge_records(self, valid_df: DataFrame, names: list[str] | None) -> DataFrame:
        if self.has_open_fields:
            merger = DynamicSchemaMerge(self.rule, self.record_columns)
            return merger.finish(merger.by_session(valid_df))
        return merge_known_fields(valid_df, self.rule, names)

    def encrypt(self, sessions: DataFrame) -> DataFrame:
        """Encrypt merged sessions, listing any fields that fail in ``withheld_fields``."""
        return self.protection.encrypt_records(sessions, failures=WITHHELD_FIELDS)

    def audit_rows(self, encrypted_df: DataFrame) -> DataFrame:
        """Convert encrypted sessions to ``AUDIT_SCHEMA`` rows, serializing each full record as JSON."""
        key = col(self.rule.key)
        record_json = fields.record_json(col("record"))
        if self.key_field in self.protection.names:
            key = self.protection.cipher.encrypt(key)
        return encrypted_df.select(key, START, END, record_json).toDF(
            *AUDIT_SCHEMA.names
        )

    def conformer(self, schema: StructType) -> RecordConformer:
        """Build a conformer that converts encrypted sessions to the target schema."""
        derived_columns = {
            name: col(name) for name in (START, END, EVENT_COUNT, WITHHELD_FIELDS)
        }
        derived_columns[DATE] = utc_date(START)
        derived_columns |= {name: lit(value) for name, value in self.constants.items()}
        if self.untyped:
            derived_columns[self.key_field] = fields.to_text(
                col("record")[self.key_field]
            )
            derived_columns[RECORD_JSON] = fields.record_json(col("record"))
        if self.attributes is not None:
            merged_attributes = col("attributes")
            derived_columns[ATTRIBUTES_JSON] = fields.record_json(merged_attributes)
            derived_columns |= {
                name: fields.to_text(merged_attributes[name])
                for name in self.attributes
            }
        return RecordConformer(schema, derived_columns, self.stamp)

    def target_rows(self, schema: StructType) -> Callable[[DataFrame], DataFrame]:
        """Return a transform from encrypted sessions to target rows. See :meth:`finisher`."""
        if self.key_field not in schema.names:
            raise ValueError(
                f"the target has no column for the key field {self.key_field}"
            )
        self.protection.check_target(schema)
        conform = self.conformer(schema)
        has_key = isnotnull(named(self.key_field))
        return lambda encrypted_df: conform(encrypted_df).filter(has_key)

    def finisher(self, schema: StructType) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that encrypts merged sessions and converts them to target rows.

        Rows whose key cannot be converted are dropped. Raises an error if the target schema has
        no key column or cannot store ciphertext.
        """
        to_target_rows = self.target_rows(schema)
        return lambda sessions: to_target_rows(self.encrypt(sessions))

    def rows_from_archive(self, archive_df: DataFrame, schema: StructType) -> DataFrame:
        """Build target rows from individually encrypted events, without using the cipher.

        :param archive_df: rows with ``key``, ``event_time``, ``seq`` and ``record_json``
        """
        names = self.fields_for(schema)
        events = archive_df.withColumn(
            "record", parse_object(col(RECORD_JSON), names)["fields"]
        )
        sessions = self._merge_records(events, names).withColumn(
            WITHHELD_FIELDS, lit(None)
        )
        return self.target_rows(schema)(sessions)

    def session_rows(self, messages: DataFrame, schema: StructType) -> DataFrame:
        """Transform a batch of messages into target rows."""
        finalize = self.finisher(schema)
        return finalize(self.merge(messages, schema))
