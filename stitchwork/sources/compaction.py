"""Compact a session table's small files into a few files per date partition."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stitchwork.functions.times import utc_date
from stitchwork.operators.sessions import DATE, START
from stitchwork.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_files(
    table: SnapshotTable, id_col: str, max_file_bytes: int = 256 << 20
) -> CompactionResult:
    """Partition the table by ``session_date`` into files of up to roughly ``max_file_bytes``,
    deduplicating on ``id_col`` to remove retried inserts.

    The new version replaces the old one only after validating that it contains every ID. A table
    that is already partitioned is left unchanged.
    """
    df = table.read()
    counts_before = table.usage()[0], df.count()
    if DATE in df.columns:
        return CompactionResult(*counts_before, *counts_before)

    def validate_no_missing_ids(written_df: DataFrame) -> None:
        written_ids_df = written_df.select(col(id_col).alias("kept"))
        if not df.join(
            written_ids_df, col(id_col).eqNullSafe(col("kept")), "left_anti"
        ).isEmpty():
            raise RuntimeError("the rewritten table lacks rows, so the old one stays")

    # Range partitioning by date and ID gives each date tasks, and thus files, in proportion to its size.
    num_files = table.usage()[1] // max_file_bytes + 1
    partitioned_df = df.withColumn(DATE, utc_date(START)).repartitionByRange(
        num_files, DATE, id_col
    )
    table.replace(
        partitioned_df.dropDuplicates([DATE, id_col]),
        partition_by=[DATE],
        check=validate_no_missing_ids,
    )
    result = CompactionResult(*counts_before, table.usage()[0], table.read().count())
    log.info("compacted %s: %s", table.location, result)
    return result
