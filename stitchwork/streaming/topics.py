"""Run the session job on a partitioned Kafka topic, tracking the outcome of every record."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from stitchwork.operators.merge import EVENT_COUNT
from stitchwork.operators.session_job import SessionJob
from stitchwork.sources.folders import Location
from stitchwork.sources.inputs import from_kafka, decode_kafka_position
from stitchwork.sources.replay import Replay, await_all_input
from stitchwork.sources.tables import AppendTable
from stitchwork.streaming.sessions import (
    build_message_session_stream,
    start_side_outputs,
)

_LAST_SEQ = "last_seq"
_SIDE_OUTPUT_POLL_SECONDS = 0.5


class TopicSessionPipeline:
    """Manages the ``target``, ``rejected`` and ``late`` tables and checkpoints in one directory.

    A topic has no arrival times. A record is too late if its timestamp is more than the arrival
    limit behind that of a keyed record from an earlier poll, in any partition.

    :param records: a streaming DataFrame with the schema of Spark's Kafka source
    :param schema: the target table schema
    """

    def __init__(
        self,
        job: SessionJob,
        records: DataFrame,
        schema: StructType,
        output_dir: Location,
    ):
        self._job = replace(job, number_field=_LAST_SEQ)
        self._folder = output_dir
        self._messages = from_kafka(records)
        self._columns = schema.names
        target_schema = (
            StructType(list(schema)).add(EVENT_COUNT, "long").add(_LAST_SEQ, "long")
        )
        self.target = AppendTable(output_dir / "target").create(target_schema)
        self.rejected = AppendTable(output_dir / "rejected")
        self.late = AppendTable(output_dir / "late")
        self.sessions = build_message_session_stream(
            self._job,
            self._messages,
            self.target,
            output_dir / "checkpoint",
            late=self.late,
            whole_sessions=True,
        )

    def run_to_end(self, replay: Replay | None = None) -> None:
        """Process all available records from the topic or a replay, then close every session.

        Rejected records are written concurrently, using cores left idle between session stages.
        """
        output_args = self.rejected, self.late, self._folder / "side-checkpoint"
        options = {
            "every_seconds": _SIDE_OUTPUT_POLL_SECONDS,
            "schema": self.target.schema(),
        }
        side_query = start_side_outputs(
            self._job, self._messages, *output_args, **options
        )
        try:
            self.sessions.run_to_end(replay)
            await_all_input(side_query)
        finally:
            side_query.stop()

    def outcomes(self) -> DataFrame:
        """Return a row per session (at its last record's offset) and per rejected or late record."""

        def build_outcome_columns(
            seq_col: str, outcome_expr: str, count_expr: str
        ) -> list:
            aliased_cols = expr(outcome_expr).alias("outcome"), expr(count_expr).alias(
                "message_count"
            )
            return [*decode_kafka_position(col(seq_col)), *aliased_cols]

        sessions = self.target.read()
        merged = sessions.select(
            *build_outcome_columns(_LAST_SEQ, "'merged'", EVENT_COUNT), *self._columns
        )
        excluded = (
            self.rejected.read()
            .union(self.late.read())
            .select(build_outcome_columns("seq", "reason", "1L"))
        )
        return merged.unionByName(excluded, allowMissingColumns=True)
