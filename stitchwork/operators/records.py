"""Transforms that decode, repair and parse raw messages into keyed records.

Each step adds columns without dropping rows, so rejected messages can be accounted for. No step
shuffles, and all of them support both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    transform_values,
    when,
)

from stitchwork.functions import fields, payloads
from stitchwork.functions.encoding import from_any_base64, from_base64, from_utf8
from stitchwork.functions.jsonparse import SecretSelector, parse_object
from stitchwork.functions.render import scalar_to_json
from stitchwork.functions.text import is_blank
from stitchwork.operators.frames import with_column_no_pushdown

DEFAULT_KEY_FIELD = "quoteId"
# Sentinel values that producers send in place of a missing key.
PLACEHOLDER_KEYS = ("", "null", "Null", "NONE", "None")

UNDECODABLE = "undecodable"
NOT_OBJECT = "not_object"
NO_KEY = "no_key"
PLACEHOLDER_KEY = "placeholder_key"
UNCONVERTIBLE_KEY = "unconvertible_key"


def decode(messages: DataFrame, tolerant: bool = False) -> DataFrame:
    """Add ``payload_text`` and its ``encoding``: plain, base64 or undecodable.

    :param tolerant: also accept a byte-order mark, ISO-8859-1, and URL-safe or unpadded base64
    """
    payload = col("payload")
    raw_text = col("_sent")
    is_plain = col("_plain")
    decode_text = payloads.tolerant_text if tolerant else from_utf8
    base64_decoded = from_utf8(
        from_any_base64(raw_text) if tolerant else from_base64(raw_text)
    )
    encoding = when(is_plain, "plain").when(isnull("payload_text"), UNDECODABLE)
    return (
        messages.withColumn("_sent", decode_text(payload))
        .withColumn("_plain", payloads.is_plain_json(raw_text))
        .withColumn("payload_text", when(is_plain, raw_text).otherwise(base64_decoded))
        .withColumn("encoding", encoding.otherwise("base64"))
        .drop("_sent", "_plain")
    )


def filter_decodable(messages: DataFrame) -> DataFrame:
    """Return the messages that can be decoded, with ``payload_text`` added."""
    decoded_df = with_column_no_pushdown(
        decode(messages), "payload_text", col("payload_text")
    )
    return decoded_df.filter("payload_text IS NOT NULL")


def repair(decoded_df: DataFrame, tolerant: bool = False) -> DataFrame:
    """Repair malformed JSON, adding ``repaired_text`` and a ``changed`` flag.

    :param tolerant: also remove trailing commas in arrays
    """
    text = payloads.repair(col("payload_text"))
    repaired_df = decoded_df.withColumn(
        "repaired_text",
        payloads.remove_array_trailing_commas(text) if tolerant else text,
    )
    return repaired_df.withColumn("changed", expr("repaired_text != payload_text"))


def parse_messages(
    messages: DataFrame,
    names: Iterable[str] | None = None,
    repairs: bool = True,
    tolerant: bool = False,
    secrets: SecretSelector | None = None,
) -> DataFrame:
    """Decode, repair and parse messages, adding ``is_json`` and ``record`` (null for non-objects).

    :param names: top-level fields to keep; defaults to all fields
    :param repairs: disable for producers of valid JSON, as repairs could corrupt string values
    :param secrets: selects the values to encrypt later. Records parsed with this option can be
        merged, but must be encrypted before they are read.
    """
    decoded_df = decode(messages, tolerant)
    text_df = repair(decoded_df, tolerant) if repairs else decoded_df
    text = col("repaired_text" if repairs else "payload_text")
    parsed_df = text_df.withColumn(
        "_parsed", parse_object(text, names, unquote=True, secrets=secrets)
    )
    columns = {"is_json": isnotnull("_parsed"), "record": col("_parsed.fields")}
    return parsed_df.withColumns(columns).drop("_parsed")


def records(messages: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Return the messages whose payload is a JSON object, parsed into ``record``."""
    return parse_messages(messages, names).filter("record IS NOT NULL")


def classify(
    messages: DataFrame,
    names: Iterable[str] | None = None,
    key_field: str = DEFAULT_KEY_FIELD,
    repairs: bool = True,
    tolerant: bool = False,
    secrets: SecretSelector | None = None,
) -> DataFrame:
    """Parse messages and add their ``key`` and rejection ``reason`` (null if valid).

    The key is the field's string representation, so 7 and "7" are the same key. It is never
    trimmed or case-folded.
    """
    selected_fields = None if names is None else [key_field, *names]
    parsed_df = parse_messages(messages, selected_fields, repairs, tolerant, secrets)
    raw_key = col("record")[key_field]
    key = col("key")
    reason = (
        when(expr("NOT is_json"), UNDECODABLE)
        .when(isnull("record"), NOT_OBJECT)
        .when(isnull(key), NO_KEY)
        .when(key.isin(*PLACEHOLDER_KEYS), PLACEHOLDER_KEY)
        .when(is_blank(key), UNCONVERTIBLE_KEY)
    )
    key_text = fields.to_text(
        fields.strip_secret_markers(raw_key) if secrets else raw_key
    )
    return with_column_no_pushdown(parsed_df, "key", key_text).withColumn(
        "reason", reason
    )


def parse_keyed_records(
    messages: DataFrame,
    names: Iterable[str] | None = None,
    key_field: str = DEFAULT_KEY_FIELD,
    secrets: SecretSelector | None = None,
) -> DataFrame:
    """Parse messages and keep those that contain a record with a valid key."""
    return classify(messages, names, key_field, secrets=secrets).filter(
        "reason IS NULL"
    )


def classify_keys(messages: DataFrame, key_field: str = DEFAULT_KEY_FIELD) -> DataFrame:
    """Keep messages with a non-null key and add ``key_status``: usable, placeholder or unconvertible."""
    reason = col("reason")
    status = when(reason == PLACEHOLDER_KEY, "placeholder").when(
        reason == UNCONVERTIBLE_KEY, "unconvertible"
    )
    keyed_df = classify(messages, (), key_field).filter("key IS NOT NULL")
    return keyed_df.withColumn("key_status", status.otherwise("usable"))


def get_rejected_messages(
    classified_df: DataFrame, with_payloads: bool = False
) -> DataFrame:
    """Return rejected messages with their reason. Payloads may contain PII, so they are opt-in."""
    output_columns = [
        "seq",
        "message_id",
        "source_partition",
        "source_offset",
        "event_time",
        "reason",
    ]
    output_columns += ["payload"] if with_payloads else []
    available_columns = [
        name for name in output_columns if name in classified_df.columns
    ]
    return classified_df.filter("reason IS NOT NULL").select(available_columns)


def explode_fields(parsed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Explode each record into one row per top-level field, as ``field_name`` and ``value``."""
    return parsed_df.select(*id_columns, explode("record").alias("field_name", "value"))


def attributes_as_record(messages: DataFrame) -> DataFrame:
    """Convert ``attributes`` to a record of JSON strings. A null map becomes an empty record."""
    attributes = coalesce("attributes", create_map())
    json_attributes = transform_values(
        attributes, lambda _, value: scalar_to_json(value)
    )
    return messages.withColumn("attributes", json_attributes)


def parse_decoded_records(
    decoded_df: DataFrame, key_field: str = DEFAULT_KEY_FIELD
) -> DataFrame:
    """Parse records supplied in ``as_bytes``, ``as_text`` or the key-record pair ``as_pair``.

    An upstream reader has already decoded them, so base64 decoding and repair are skipped. Adds
    the input ``form``, ``status``, ``record`` and ``key``. The key is always extracted from the
    record, because a pair's key is not trusted.
    """
    text_by_form = {
        "bytes": from_utf8(col("as_bytes")),
        "text": col("as_text"),
        "pair": col("as_pair.record_text"),
    }
    form = coalesce(
        *[when(isnotnull(f"as_{name}"), name) for name in text_by_form], lit("none")
    )
    text = coalesce(
        *[when(col("form") == name, value) for name, value in text_by_form.items()]
    )
    status = when(isnull("_parsed"), UNDECODABLE).when(isnull("record"), NOT_OBJECT)
    return (
        decoded_df.withColumn("form", form)
        .withColumn("_parsed", parse_object(text))
        .withColumn("record", col("_parsed.fields"))
        .withColumn("status", status.otherwise("record"))
        .withColumn("key", fields.to_text(col("record")[key_field]))
        .drop("_parsed")
    )


def get_channel() -> Column:
    """Return the message's ``channel`` attribute, defaulting to "unknown"."""
    return coalesce(col("attributes")["channel"], lit("unknown")).alias("channel")
