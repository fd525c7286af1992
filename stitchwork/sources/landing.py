"""Serialize messages as JSON Lines and ingest such files from a landing directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stitchwork.functions.encoding import from_base64
from stitchwork.sources.folders import Location
from stitchwork.sources.inputs import stream_files
from stitchwork.sources.tables import AppendTable
from stitchwork.streaming.queries import start_routing

LINE_SCHEMA = (
    "seq bigint, event_time timestamp, attributes map<string,string>, payload string"
)

# JSON write options that preserve microsecond precision and null fields.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_JSON_READ_OPTIONS = {
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def serialize_message() -> Column:
    """Serialize a message as one line of JSON, with a base64-encoded payload."""
    return to_json(
        struct("seq", "event_time", "attributes", "payload"), JSON_WRITE_OPTIONS
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into a ``message`` column, null unless the line is exactly one valid message."""
    line = col("line")
    # Spark's JSON parser ignores trailing content. Parsing the line as the first element of an
    # array, followed by its own MD5 digest, verifies that nothing comes after the object.
    wrapped_line = concat(lit("["), line, lit(',{"payload":"'), md5(line), lit('"}]'))
    parsed_pair = from_json(
        wrapped_line, f"array<struct<{LINE_SCHEMA}>>", _JSON_READ_OPTIONS
    )
    record = get("_pair", 0)
    digest = get("_pair", 1)["payload"]
    decoded_df = lines_df.withColumn("_pair", parsed_pair).withColumn(
        "_payload", from_base64(record["payload"])
    )
    is_valid = (
        (digest == md5(line))
        & isnotnull(record["seq"])
        & isnotnull(record["event_time"])
        & (isnull(record["payload"]) | isnotnull("_payload"))
    )
    message = when(is_valid, record.withField("payload", col("_payload")))
    return decoded_df.withColumn("message", message).drop("_pair", "_payload")


def start_ingestion(
    landing_dir: Location,
    messages_table: AppendTable,
    quarantine_table: AppendTable,
    checkpoint_dir: Location,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that ingests each landing file once and quarantines corrupt lines."""
    raw_df = stream_files(landing_dir, "value string", "text")
    parsed_df = parse_lines(raw_df.selectExpr("value AS line", "_metadata.file_name"))
    pruned_df = parsed_df.withColumn("line", when(isnull("message"), col("line")))
    routes = {
        messages_table: lambda df: df.filter("message IS NOT NULL").select("message.*"),
        quarantine_table: lambda df: df.filter("message IS NULL").select(
            "file_name", "line"
        ),
    }
    return start_routing(pruned_df, routes, checkpoint_dir, every_seconds, cache=True)
