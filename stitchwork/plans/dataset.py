"""Input table schemas, readers and shared configuration for the prebuilt quote jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.types import ArrayType, StringType, StructType

from stitchwork.functions.cipher import Cipher
from stitchwork.functions.render import to_canonical_json
from stitchwork.functions.secrets import enable_secret_columns
from stitchwork.operators.conform import ProcessingTimestamp
from stitchwork.operators.merge import compact_sessions
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.session_job import SessionJob
from stitchwork.operators.sessions import SessionConfig
from stitchwork.sources.catalogue import Catalogue
from stitchwork.sources.folders import Location
from stitchwork.sources.inputs import (
    MESSAGE_SCHEMA,
    repartition_small_input,
    stream_files,
)
from stitchwork.sources.replay import DEFAULT_INTERVAL, Replay

# PII field names in payloads (including the upstream misspelling) and PII column names in tables.
PERSONAL_FIELDS = (
    "names",
    "documentNumber",
    "email",
    "parternalLastName",
    "maternalLastName",
    "cellPhone",
)
PERSONAL_COLUMNS = (
    "given_names",
    "paternal_name",
    "maternal_name",
    "document_number",
    "email",
    "cell_phone",
)
# Quote attribute columns in the stored table and in the event feed.
STORED_VALUE_COLUMNS = (
    "product",
    *PERSONAL_COLUMNS,
    *("age", "score", "premium", "accepted", "birth_date", "created_at"),
)
EVENT_VALUE_COLUMNS = (*STORED_VALUE_COLUMNS, "campaign")

# Dummy encryption key for the sample tables. Production runs read their key from a secret.
SAMPLE_CIPHER = Cipher(b"0123456789abcdef", b"fedcba9876543210")
# A fixed processing time keeps job output deterministic.
SAMPLE_CLOCK = datetime(2024, 4, 12, 12, tzinfo=UTC)

FIELD_ENCRYPTION_POLICY = EncryptionPolicy(SAMPLE_CIPHER, PERSONAL_FIELDS)
COLUMN_ENCRYPTION_POLICY = EncryptionPolicy(SAMPLE_CIPHER, PERSONAL_COLUMNS)
QUOTE_JOB = SessionJob(
    FIELD_ENCRYPTION_POLICY, stamp=ProcessingTimestamp(clock=SAMPLE_CLOCK)
)
EVENT_SESSION_CONFIG = SessionConfig("quote_id")

# Column DDL for the main target table, excluding the key and session bounds.
QUOTE_COLUMNS = (
    "requestNumber bigint, product string, names string, documentNumber string, email string, "
    "parternalLastName string, maternalLastName string, cellPhone string, age bigint, "
    "score double, premium decimal(38,9), accepted boolean, birthDate date, createdAt timestamp, "
    "localAt timestamp_ntz, callTime string, token binary, "
    "holder struct<email:string,city:string>, tags array<string>, processDatetime timestamp_ntz"
)


def _string_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "quote_messages": MESSAGE_SCHEMA,
    "quote_events": (
        "seq bigint, event_time timestamp, arrival_time timestamp, quote_id string, "
        f"event_name string, client_time string, {_string_columns_ddl(EVENT_VALUE_COLUMNS)}"
    ),
    "stored_quotes": (
        "row_id bigint, quote_id string, session_start timestamp, session_end timestamp, "
        f"product string, {_string_columns_ddl(PERSONAL_COLUMNS)}, age bigint, score double, "
        "premium decimal(38,9), accepted boolean, birth_date date, created_at timestamp, "
        "process_datetime timestamp_ntz"
    ),
    "quote_applications": (
        "application_id bigint, quote_id string, submitted_at timestamp, "
        "holder struct<given_names:string,age:bigint,address:struct<street:string,city:string>,"
        "contact:struct<email:string,cell_phone:string,best_time:string>>, "
        "people array<struct<given_names:string,email:string,age:bigint,relation:string>>, "
        "tags array<string>, consents array<boolean>, rates array<double>, "
        "payment_plans array<array<bigint>>"
    ),
    "quote_documents": "document_id bigint, quote_id string, body string",
    "sealed_documents": "sealed_id bigint, quote_id string, body string",
    "handover_records": (
        "record_id bigint, event_time timestamp, as_bytes binary, as_text string, "
        "as_pair struct<pair_key:string,record_text:string>"
    ),
    "subject_requests": (
        "request_id bigint, request_kind string, received_at timestamp, document_number string, "
        "email string"
    ),
    "target_columns": (
        "column_id bigint, target_name string, ordinal int, field_name string, "
        "field_type string, field_mode string"
    ),
    "field_rules": (
        "rule_id bigint, spec_name string, spec_mode string, field_name string, field_action string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}

# Target bytes per task when repartitioning a small input, by processing cost.
HIGH_COST_BYTES_PER_TASK = 32 << 10
MEDIUM_COST_BYTES_PER_TASK = 1 << 20


class Dataset:
    """Reader for a directory of tables, each stored as a ``<table>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        enable_secret_columns(spark)
        self.spark = spark
        self._folder = Location(spark, data_dir)

    def location(self, table: str) -> Location:
        return self._folder / f"{table}.parquet"

    def read(self, table: str, bytes_per_task: int | None = None) -> DataFrame:
        """Read a table, repartitioning a small input according to ``bytes_per_task`` if given."""
        source = self.location(table)
        df = self.spark.read.schema(SCHEMAS[table]).parquet(source.path)
        return (
            df
            if bytes_per_task is None
            else repartition_small_input(df, source, bytes_per_task)
        )

    def stream(self, table: str, bytes_per_task: int | None = None) -> DataFrame:
        """Read a table as a stream, with no ordering guarantee."""
        source = self.location(table)
        df = stream_files(source, SCHEMAS[table])
        return (
            df
            if bytes_per_task is None
            else repartition_small_input(df, source, bytes_per_task)
        )

    def replay(
        self,
        table: str,
        *columns: str,
        interval: timedelta = DEFAULT_INTERVAL,
        pauses: Sequence[datetime] = (),
        since: datetime | None = None,
    ) -> Replay:
        """Replay a table's ``seq``, timestamps and ``columns`` as a stream in arrival order."""
        df = self.read(table).select("seq", "event_time", "arrival_time", *columns)
        return Replay(
            df.filter(df.arrival_time >= since) if since else df, interval, pauses
        )

    def messages(self) -> DataFrame:
        """Read the raw messages, partitioned for jobs that parse them."""
        return self.read("quote_messages", HIGH_COST_BYTES_PER_TASK)

    def keyed_events(self, bytes_per_task: int | None = None) -> DataFrame:
        """Read the events whose quote ID is neither null nor blank."""
        return self.read("quote_events", bytes_per_task).filter(
            EVENT_SESSION_CONFIG.has_key()
        )

    def current_quotes(self) -> DataFrame:
        """Read the stored quotes, merging their partial rows into one row per quote."""
        stored_quotes = self.read("stored_quotes", MEDIUM_COST_BYTES_PER_TASK)
        return compact_sessions(
            stored_quotes, "quote_id", STORED_VALUE_COLUMNS, "row_id"
        )

    def catalogue(self) -> Catalogue:
        return Catalogue(self.read("target_columns"))


def build_session_schema(columns_ddl: str = QUOTE_COLUMNS) -> StructType:
    """Build a target schema from the quote key, the session bounds and the given columns."""
    base_ddl = "quoteId string, session_start timestamp, session_end timestamp"
    return StructType.fromDDL(f"{base_ddl}, {columns_ddl}")


def flatten_quotes(quotes: DataFrame) -> DataFrame:
    """Flatten the main target's binary, struct and array columns into string columns."""
    replacements = {
        "token": [expr("hex(token) AS token_hex")],
        "holder": [
            expr("holder.email AS holder_email"),
            expr("holder.city AS holder_city"),
        ],
        "tags": [
            when(
                isnotnull("tags"),
                to_canonical_json(col("tags"), ArrayType(StringType())),
            ).alias("tags_json")
        ],
    }
    return quotes.select(
        [column for name in quotes.columns for column in replacements.get(name, [name])]
    )
