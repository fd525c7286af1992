"""Loads multiple target tables from a single merge and encryption pass."""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from stitchwork.functions import fields
from stitchwork.operators.conform import (
    missing_required_columns,
    disambiguate_column_names,
)
from stitchwork.operators.session_job import SessionJob
from stitchwork.operators.sessions import START
from stitchwork.sources.catalogue import Catalogue
from stitchwork.sources.folders import Location, create_scratch_dir
from stitchwork.sources.tables import AppendTable

log = logging.getLogger(__name__)

REJECTION_SCHEMA = (
    StructType()
    .add("target_name", "string")
    .add("key", "string")
    .add(START, "timestamp")
    .add("missing_fields", "string")
    .add("record_json", "string")
)


def find_rejected_rows(
    job: SessionJob, sessions: DataFrame, target_name: str, schema: StructType
) -> DataFrame:
    """Return the encrypted sessions that would have a null in a required target column."""
    required_schema = StructType([field for field in schema if not field.nullable])
    session_struct = struct("record", START).alias("_session")
    record = col("_session.record")
    conformed_df = job.conformer(required_schema)(sessions, session_struct)
    validated_df = conformed_df.toDF(
        *disambiguate_column_names(required_schema).names, "_session"
    ).select(
        lit(target_name).alias("target_name"),
        fields.to_text(record[job.key_field]).alias("key"),
        f"_session.{START}",
        missing_required_columns(required_schema).alias("missing_fields"),
        fields.record_json(record).alias("record_json"),
    )
    return validated_df.filter("missing_fields IS NOT NULL")


def load_targets(
    job: SessionJob,
    messages: DataFrame,
    catalogue: Catalogue,
    warehouse: Location,
    rejects_table: AppendTable | None = None,
    commit_id: str = "load",
) -> dict[str, AppendTable]:
    """Sessionize a batch of messages and append it to every target, creating missing tables.

    :param rejects_table: if set, enforce required columns and write rejected sessions to this
        table, still encrypted
    :param commit_id: idempotency key for the load; a retry with the same ID only performs the
        writes that a failed attempt did not complete
    """
    schemas = catalogue.schemas()
    conformers = {name: job.conformer(schema) for name, schema in schemas.items()}
    for name, schema in schemas.items():
        if lossy_columns := job.protection.lossy_columns(schema):
            log.warning(
                "target %s cannot hold the ciphertext of %s",
                name,
                ", ".join(lossy_columns),
            )
    tables = {}
    with create_scratch_dir(messages.sparkSession, "merged") as scratch_dir:
        merged_df = job.merge(messages, *schemas.values()).drop(job.rule.key)
        sessions = scratch_dir.store(job.encrypt(merged_df))
        for name, schema in schemas.items():
            table_dir = f"target-{quote(name, safe='')}"
            target_df = conformers[name](sessions).toDF(
                *disambiguate_column_names(schema).names
            )
            if rejects_table is not None:
                rejects_table.append(
                    find_rejected_rows(job, sessions, name, schema),
                    f"{commit_id}-{table_dir}",
                )
                target_df = target_df.filter(isnull(missing_required_columns(schema)))
            tables[name] = AppendTable(warehouse / table_dir).create(
                disambiguate_column_names(schema)
            )
            tables[name].append(target_df, commit_id)
    return tables
