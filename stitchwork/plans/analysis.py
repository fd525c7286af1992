"""Analysis jobs for tuning the session job, capacity planning and modeling the stored quotes."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stitchwork.functions import fields
from stitchwork.functions.times import micros_between, utc_date
from stitchwork.operators import (
    acceptance,
    estimates,
    gap_model,
    identity,
    records,
    session_reports,
)
from stitchwork.operators.merge import merge_columns
from stitchwork.operators.sessions import END, START
from stitchwork.plans.dataset import (
    EVENT_SESSION_CONFIG,
    EVENT_VALUE_COLUMNS,
    MEDIUM_COST_BYTES_PER_TASK,
    Dataset,
)
from stitchwork.sources.folders import create_scratch_dir

FORM_STEPS = ("start", "identify", "contact", "details", "price", "decide")


def merge_conflicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, how often sessions have conflicting values and how often the merged
    value depends on arrival order or blank handling."""
    events = Dataset(spark, data_dir).keyed_events(MEDIUM_COST_BYTES_PER_TASK)
    return session_reports.count_merge_conflicts(
        events, EVENT_SESSION_CONFIG, EVENT_VALUE_COLUMNS
    )


def session_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    gaps: Sequence[int] = (60, 120, 300, 600, 1800, 3600),
) -> DataFrame:
    """Compute session counts and sizes for each candidate session gap."""
    return session_reports.sweep_session_gaps(
        Dataset(spark, data_dir).keyed_events(), EVENT_SESSION_CONFIG, gaps
    )


def open_sessions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions and their events per minute, for sizing the streaming job."""
    return session_reports.count_open_sessions(
        Dataset(spark, data_dir).keyed_events(), EVENT_SESSION_CONFIG
    )


def quote_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quote form funnel per product, showing the steps reached and the drop-off."""
    events = Dataset(spark, data_dir).keyed_events()
    return session_reports.compute_funnel(
        events, EVENT_SESSION_CONFIG, "product", "event_name", FORM_STEPS
    )


def watermark_lag_audit(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = (120, 420)
) -> DataFrame:
    """Report hourly lag behind the max event time seen, to estimate what a watermark would drop."""
    events = Dataset(spark, data_dir).keyed_events()
    return session_reports.compute_watermark_lag(events, EVENT_SESSION_CONFIG, delays)


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the keys, including placeholders, that account for at least ``share`` of all records."""
    keys = records.classify_keys(Dataset(spark, data_dir).messages()).selectExpr(
        "key AS quote_id"
    )
    return estimates.approx_frequent_values(keys, "quote_id", share)


def distinct_quotes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct quotes and customers per day and overall, to forecast table growth."""
    keyed_records = records.parse_keyed_records(
        Dataset(spark, data_dir).messages(), ["documentNumber"]
    )
    columns_to_count = {
        "estimated_quotes": col("key"),
        "estimated_customers": fields.to_text_or_null(col("record")["documentNumber"]),
    }
    return estimates.approx_distinct_counts(
        keyed_records, utc_date("event_time").cast("string"), columns_to_count
    )


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay quantiles per channel, for choosing the allowed lateness."""
    messages = Dataset(spark, data_dir).read("quote_messages")
    delays = messages.select(
        records.get_channel(), EVENT_SESSION_CONFIG.delay().alias("delay_us")
    )
    quantiles = estimates.approx_quantiles(
        delays, "channel", ["delay_us"], (500, 900, 990, 999), 1000
    )
    return quantiles.withColumnsRenamed(
        {"level": "permille", "row_count": "delivery_count"}
    )


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of session duration and event count per product."""
    sessions = merge_columns(
        Dataset(spark, data_dir).keyed_events(), EVENT_SESSION_CONFIG, ["product"]
    )
    active_us = micros_between(START, END) - EVENT_SESSION_CONFIG.gap
    session_metrics = sessions.fillna({"product": ""}).withColumn(
        "active_us", active_us
    )
    quantiles = estimates.approx_quantiles(
        session_metrics, "product", ["active_us", "event_count"], (50, 90, 99), 100
    )
    return quantiles.withColumnsRenamed(
        {"level": "percent_level", "row_count": "session_count"}
    )


def link_quotes_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link quotes by customer or household by matching ciphertext, without the encryption key."""
    stored_quotes = Dataset(spark, data_dir).read("stored_quotes")
    identifiers = "document_number", "email", "cell_phone"
    return identity.link_by_identifiers(stored_quotes, "quote_id", identifiers)


def quote_acceptance_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """Train an acceptance model on quotes before the cutoff, save it, and use it to score the
    remaining quotes. No PII columns are used as features."""
    numeric_features = ("age", "score", "premium")
    scratch = create_scratch_dir(spark, "acceptance")
    current_quotes = Dataset(spark, data_dir).current_quotes()
    quotes = scratch.store(
        current_quotes.select(
            "quote_id", "last_end", "accepted", "product", *numeric_features
        )
    )
    is_holdout = col("last_end") >= cutoff
    model_path = (scratch.location / "model").path
    acceptance.train(
        quotes.filter(~is_holdout), "accepted", numeric_features, "product"
    ).save(model_path)
    predictions = acceptance.score(
        quotes.filter(is_holdout), PipelineModel.load(model_path)
    )
    return predictions.select("quote_id", "accepted", "probability")


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inactivity gap that best separates within-session from between-session gaps."""
    return gap_model.fit_gap_model(
        Dataset(spark, data_dir).keyed_events(), EVENT_SESSION_CONFIG
    )
