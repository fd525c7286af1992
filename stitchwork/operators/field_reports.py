"""Data quality reports: unknown payload fields, conversion failures, corruption, schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    map_filter,
    map_keys,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from stitchwork.functions import convert, fields
from stitchwork.functions.jsonparse import parse_object
from stitchwork.functions.payloads import NON_JSON_NULLS
from stitchwork.functions.times import utc_date
from stitchwork.operators import records
from stitchwork.operators.conform import CONTROL_FIELDS, ProcessingTimestamp
from stitchwork.sources.catalogue import Catalogue
from stitchwork.sources.folders import create_scratch_dir
from stitchwork.sources.inputs import create_settings_df


def project_to_targets(parsed_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Project each record onto each target's fields as JSON, and count the dropped fields."""
    retained_fields = map_filter(
        "record",
        lambda name, _: array_contains("target_fields", name)
        & ~name.isin(*CONTROL_FIELDS),
    )
    projected_df = parsed_df.select(
        "seq", "record", catalogue.each_target()
    ).withColumn("kept", retained_fields)
    return projected_df.filter("size(kept) > 0").select(
        "seq",
        "target_name",
        fields.record_json(col("kept")).alias("record_json"),
        expr("size(record) - size(kept) AS dropped_count"),
    )


def find_unknown_fields(keyed_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the fields missing from each target's schema, with counts and first/last seen times."""
    field_names_df = keyed_df.select(
        "key", "event_time", explode(map_keys("record")).alias("field_name")
    )
    usage_df = (
        field_names_df.filter(~col("field_name").isin(*CONTROL_FIELDS))
        .groupBy("field_name")
        .agg(
            count("*").alias("record_count"),
            count_distinct("key").alias("quote_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    per_target_df = usage_df.select(catalogue.each_target(), "*")
    return per_target_df.filter("NOT array_contains(target_fields, field_name)").drop(
        "target_fields"
    )


def _is_unconvertible(value: Column, text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType | MapType):
        return ~value.startswith("[" if isinstance(dtype, ArrayType) else "{")
    return isnull(convert.from_json(value, dtype, text))


def count_conversion_failures(
    keyed_df: DataFrame,
    catalogue: Catalogue,
    processing_ts: ProcessingTimestamp = ProcessingTimestamp(),
) -> DataFrame:
    """Count the non-missing values and the type conversion failures for each target column."""
    columns = [
        c
        for c in catalogue.columns
        if c.field_name not in (*CONTROL_FIELDS, processing_ts.column)
    ]
    dtypes = list(dict.fromkeys(column.dtype for column in columns))
    target_columns_df = create_settings_df(
        keyed_df.sparkSession,
        [
            (c.target_name, c.field_name, c.field_type, dtypes.index(c.dtype))
            for c in columns
        ],
        "target_name string, field_name string, field_type string, conversion int",
    )
    conversions_df = create_settings_df(
        keyed_df.sparkSession,
        sorted({(column.field_name, dtypes.index(column.dtype)) for column in columns}),
        "field_name string, conversion int",
    )
    value = col("value")
    text = col("text")
    conversion = col("conversion")
    has_failed = coalesce(
        *[
            when(conversion == i, _is_unconvertible(value, text, t))
            for i, t in enumerate(dtypes)
        ],
        lit(False),
    )
    counts_df = (
        records.explode_fields(keyed_df, "seq")
        .filter(~fields.is_missing(value))
        .withColumn("text", fields.to_text(value))
        .join(broadcast(conversions_df), "field_name")
        .withColumn("failed_seq", when(has_failed, col("seq")))
        .groupBy("field_name", "conversion")
        .agg(
            count("*").alias("value_count"),
            count("failed_seq").alias("failed_count"),
            F.min("failed_seq").alias("first_failed_seq"),
        )
    )
    report_df = target_columns_df.join(counts_df, conversions_df.columns, "left")
    report_df = report_df.select(*target_columns_df.columns[:3], *counts_df.columns[2:])
    return report_df.fillna(0, ["value_count", "failed_count"])


def count_repair_corruptions(messages: DataFrame) -> DataFrame:
    """Count, per field, the values in already valid messages that text repair nulls or corrupts."""
    repaired_df = records.repair(records.decode(messages))
    parsed_df = repaired_df.select(
        "changed",
        parse_object(col("payload_text"))["fields"].alias("record"),
        parse_object(when(col("changed"), col("repaired_text")))["fields"].alias(
            "repaired"
        ),
    )
    null_tokens = [f'"{token}"' for token in NON_JSON_NULLS]

    def classify_corruption(name: Column, value: Column) -> Column:
        repaired_value = fields.canonical_json(try_element_at("repaired", name))
        is_altered = col("changed") & ~fields.canonical_json(value).eqNullSafe(
            repaired_value
        )
        return when(
            is_altered, when(value.isin(null_tokens), "nulled").otherwise("damaged")
        )

    return (
        parsed_df.select(
            explode(transform_values("record", classify_corruption)).alias(
                "field_name", "harm"
            )
        )
        .groupBy("field_name")
        .agg(
            count("*").alias("value_count"),
            expr("count_if(harm = 'nulled') AS nulled_count"),
            expr("count_if(harm = 'damaged') AS damaged_count"),
        )
        .filter("nulled_count + damaged_count > 0")
    )


def compute_field_drift(
    keyed_df: DataFrame, key_field: str = records.DEFAULT_KEY_FIELD
) -> DataFrame:
    """Compute the share of records per day, field and JSON type, and the previous day's share."""
    value = col("value")
    dated_df = keyed_df.select(utc_date("event_time").alias("event_date"), "record")
    counts_df = (
        records.explode_fields(dated_df, "event_date")
        .groupBy("event_date", "field_name", fields.json_type(value).alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            count_if(fields.is_string(value) & fields.is_missing(value)).alias(
                "blank_count"
            ),
        )
    )
    # Materialize the counts: they are read twice below, and reparsing would cost far more.
    counts_df = create_scratch_dir(keyed_df.sparkSession, "field-drift").store(
        counts_df
    )
    # Every keyed record contains the key field exactly once, so its count is the daily total.
    grouped_by_day = counts_df.filter(col("field_name") == key_field).groupBy(
        "event_date"
    )
    totals_df = grouped_by_day.agg(F.sum("record_count").alias("day_total"))
    next_day_df = totals_df.selectExpr(
        "date_add(event_date, 1) AS event_date", "0D AS share_if_unseen"
    )
    field_window = Window.partitionBy("field_name", "json_type").orderBy("event_date")
    last_seen = lag("event_date").over(field_window)
    share = col("record_count") / col("day_total")
    previous_share = when(
        last_seen == date_sub("event_date", 1), lag(share).over(field_window)
    )
    return (
        counts_df.join(totals_df, "event_date")
        .join(next_day_df, "event_date", "left")
        .select(
            *counts_df.columns,
            share.alias("share"),
            coalesce(previous_share, "share_if_unseen").alias("previous_share"),
            isnull(last_seen).alias("is_new"),
        )
    )


def infer_column_types(keyed_df: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Infer a warehouse type for each field not in ``known_fields``: the first to fit all values."""
    value = col("value")
    is_date = value.rlike(r'\A"[-/0-9]++"\z') & isnotnull(
        convert.to_date(fields.to_text(value))
    )
    type_checks = {
        "BOOLEAN": value.isin("true", "false"),
        "INTEGER": value.rlike(r"\A-?[0-9]++\z") & isnotnull(value.try_cast("long")),
        "FLOAT": fields.json_type(value) == "number",
        "DATE": is_date,
        "JSON": fields.is_container(value),
    }
    is_present = col("present")
    candidate_types = [
        when(bool_and(when(is_present, check)), name)
        for name, check in type_checks.items()
    ]
    return (
        records.explode_fields(keyed_df)
        .filter(~col("field_name").isin(*CONTROL_FIELDS, *known_fields))
        .withColumn("present", ~fields.is_missing(value))
        .groupBy("field_name")
        .agg(
            count_if(is_present).alias("value_count"),
            coalesce(*candidate_types, lit("STRING")).alias("suggested_type"),
        )
    )
