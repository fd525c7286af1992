"""Streaming jobs that deduplicate message deliveries and monitor producer health."""

from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnotnull,
    min_by,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stitchwork.operators import records
from stitchwork.operators.merge import EVENT_COUNT
from stitchwork.operators.sessions import SessionConfig
from stitchwork.sources.folders import Location
from stitchwork.sources.tables import AppendTable, UpsertTable
from stitchwork.streaming import clock
from stitchwork.streaming.progress import EXCLUDED, StreamProgress, advance_progress
from stitchwork.streaming.queries import Checkpoint, start
from stitchwork.streaming.stateful import LatenessPolicy, WatermarkedStream


class DeliveryDeduplicator(WatermarkedStream):
    """Deduplicates deliveries by message ID and event time, appending the earliest arrival.

    Spark's streaming ``dropDuplicates`` keeps an arbitrary row per micro-batch and shuffles every
    duplicate, whereas an aggregation combines duplicates before the shuffle. The watermark evicts
    a message from state once no redelivery could fall within the configured arrival limit.

    A stream in arrival order has no late rows to record, so micro-batches are written directly to
    the target. The first micro-batch found to contain late rows is reprocessed, which adds only
    those rows. From then on, each micro-batch is cached for writing to both tables.
    """

    _OUTPUT_MODE = "update"

    def __init__(
        self,
        messages_df: DataFrame,
        rule: SessionConfig,
        target: AppendTable,
        checkpoint_dir: Location,
    ):
        self._columns = messages_df.columns
        self._met_late_rows = False
        super().__init__(
            messages_df.filter(rule.in_time()),
            replace(rule, key="message_id"),
            LatenessPolicy(rule.arrival_limit),
            Checkpoint(checkpoint_dir, {"gap_seconds": rule.gap_seconds}),
            target.create(messages_df.schema).append,
        )

    @contextmanager
    def running(self, every_seconds: float | None = None) -> Iterator[StreamingQuery]:
        # The first micro-batch may start before the query handle is returned.
        self._query = Future()
        with super().running(every_seconds) as query:
            self._query.set_result(query)
            yield query

    def _hold(self, events_df: DataFrame) -> DataFrame:
        rule = self._rule
        time_cols = {
            "_clock": clock.to_clock_time(unix_micros(rule.time)),
            "_batch": current_timestamp(),
        }
        watermarked_df = events_df.withColumns(time_cols).withWatermark(
            "_clock", clock.ticks_to_interval(self._wait + 1)
        )
        deduplicated_df = watermarked_df.groupBy(rule.key, "_clock", EXCLUDED).agg(
            min_by(struct(self._columns), struct(rule.arrival, rule.order)).alias(
                "first"
            ),
            count("*").alias(EVENT_COUNT),
            expr("min(_batch) = max(_batch) AS is_new"),
        )
        return deduplicated_df.filter("is_new")

    def _held(self, state_df: DataFrame) -> DataFrame:
        return state_df.sparkSession.createDataFrame([], self.rows.schema)

    def _finish(self, df: DataFrame) -> DataFrame:
        return df.select("first.*")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._process(batch_df, batch_id)
        if (
            not self._met_late_rows
            and advance_progress(StreamProgress(), self._query.result()).unlisted
        ):
            self._met_late_rows = True
            super()._process(batch_df, batch_id)

    def _may_hold_late_rows(self) -> bool:
        return self._met_late_rows


def compute_producer_health(messages_df: DataFrame, rule: SessionConfig) -> DataFrame:
    """Count total, base64, repaired, rejected and late deliveries per arrival hour and channel."""
    metric_conditions = {
        "base64_count": col("encoding") == "base64",
        "repaired_count": col("changed"),
        "rejected_count": isnotnull("reason"),
        "too_late_count": ~rule.in_time(),
    }
    # The stream is in arrival order, so an hourly window is complete as soon as a later one begins.
    classified_df = records.classify(messages_df, ()).withWatermark(
        rule.arrival, "0 seconds"
    )
    hourly_df = classified_df.groupBy(
        window(rule.arrival, "1 hour"), records.get_channel()
    ).agg(
        count("*").alias("delivery_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ],
    )
    return hourly_df.select(
        col("window.start").alias("arrival_hour"), *hourly_df.columns[1:]
    )


def start_health_metrics(
    messages_df: DataFrame,
    rule: SessionConfig,
    metrics_table: UpsertTable,
    checkpoint_dir: Location,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Start upserting :func:`compute_producer_health` metrics, including the current hour's."""
    checkpoint = Checkpoint(checkpoint_dir, {"gap_seconds": rule.gap_seconds})
    metrics_df = compute_producer_health(messages_df, rule)
    metrics_table.create(metrics_df.schema)
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: metrics_table.upsert(
            batch_df, checkpoint.commit_name(batch_id)
        )
    )
    return start(writer, checkpoint, every_seconds)
