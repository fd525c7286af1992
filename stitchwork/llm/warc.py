"""Deterministic writer and reader for sharded WARC archives: output is identical on any cluster.

Records are range-partitioned into shards and sorted by URL. Shard boundaries come from a hash-based
sample, so they depend only on the input pages. One task writes each shard, rolling over to a new
file when the compressed size would exceed a limit. A file is renamed to its final name, which
includes its digest, only once it is complete, so retried and speculative tasks are idempotent.
Publishing the manifest commits the archive, and readers see only the files it lists.

Payloads are shuffled once. Duplicates are detected by digest, and each is flagged by a small marker
row that sorts immediately before its page.
"""

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    lpad,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stitchwork.llm import warc_format
from stitchwork.llm.arrays import batch_by_size
from stitchwork.sources.folders import (
    SHUFFLE_CLEANUP_CONF,
    Location,
    Scratch,
    create_scratch_dir,
)
from stitchwork.sources.settings import session_defaults

MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, original_id string, "
    "payload binary"
)

_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 100_000
_MIN_SHARD_BYTES = 256 << 10
_READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings that, together with the input pages, fully determine an archive's bytes.

    :param date: capture time of all records
    :param file_bytes: maximum compressed file size, unless a single record exceeds it
    :param shard_bytes: approximate number of uncompressed bytes written per task
    :param least_shards: minimum target shard count; very small archives use fewer
    :param revisit_bytes: minimum payload size to deduplicate with a revisit record
    """

    date: datetime
    file_bytes: int = 1_000_000_000
    shard_bytes: int = 8 << 30
    least_shards: int = 32
    revisit_bytes: int = 100


def _add_sort_key(pages_df: DataFrame) -> DataFrame:
    """Add a binary sort key, ``place``, that orders pages by URL, page ID and payload digest."""
    df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    url_key = coalesce(concat(lit("-"), "url"), lit("~"))
    id_key = coalesce(
        lpad(F.hex(expr("page_id ^ shiftleft(1L, 63)")), 16, "0"), lit("~")
    )
    return df.withColumn(
        "place", concat_ws("\0", url_key, id_key, "digest").cast("binary")
    )


def _compute_shard_boundaries(
    metadata_df: DataFrame, settings: ArchiveSettings
) -> list[bytes]:
    """Return the sort keys that separate the shards. ``_MAX_SHARDS`` bounds the sample size."""
    record_bytes = col("size") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(record_bytes)).first()[0] or 0
    min_shards = min(settings.least_shards, total_bytes // _MIN_SHARD_BYTES)
    num_shards = min(
        max(total_bytes // settings.shard_bytes + 1, min_shards), _MAX_SHARDS
    )
    stride = total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1
    sample_df = metadata_df.where(
        pmod(xxhash64("place"), lit(stride)) < record_bytes
    ).select("place")
    sort_keys = sample_df.distinct().toArrow()["place"].sort()
    return sort_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].to_pylist()


def _find_duplicate_payloads(
    metadata_df: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Map each sort key with a duplicated payload to the sort key and URL of its ``original``."""
    first_page = F.min(struct(isnull("page_id"), "page_id", "place", "url")).alias(
        "first"
    )
    by_digest = metadata_df.where(col("size") >= min_bytes).groupBy("digest")
    duplicates_df = scratch.store(
        by_digest.agg(first_page, F.count("*").alias("n")).where("n > 1")
    )
    original = struct("first.place", "first.url").alias("original")
    return metadata_df.join(duplicates_df, "digest").select("place", original)


def _encode_records(rows: Iterable[Mapping], date: str) -> Iterator[bytes]:
    for sort_key, group in groupby(rows, itemgetter("place")):
        first_ref, occurrences = None, count()
        for row in group:
            if marker := row["original"]:
                first_ref = warc_format.record_id(marker["place"]), marker["url"]
                continue
            record_id = warc_format.record_id(sort_key, next(occurrences))
            original = first_ref if first_ref and first_ref[0] != record_id else None
            yield warc_format.encode_page_record(record_id, date, row, original)


def _write_shard(
    uri: str, shard: int, members: Iterator[bytes], date: str, max_file_bytes: int
) -> Iterator[dict]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    member = next(members, None)
    file_numbers = count()
    while member is not None:
        stem = f"part-{shard:06d}-{next(file_numbers):05d}"
        tmp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        warcinfo = warc_format.encode_warcinfo_record(
            f"{stem}/{warc_format.compute_digest(member)}", date
        )
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        num_records = 0
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as output:
            output.write(warcinfo)
            while member is not None and (
                not num_records or size + len(member) <= max_file_bytes
            ):
                output.write(member)
                digest.update(member)
                size, num_records, member = (
                    size + len(member),
                    num_records + 1,
                    next(members, None),
                )
        name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        if filesystem.get_file_info(f"{folder}/{name}").is_file:
            filesystem.delete_file(tmp_path)
        else:
            filesystem.move(tmp_path, f"{folder}/{name}")
        yield dict(
            file=name,
            shard=shard,
            records=num_records,
            bytes=size,
            sha256=digest.hexdigest(),
        )


class Archive:
    """A WARC archive in a directory that must be accessible to both Spark and PyArrow."""

    def __init__(self, folder: Location):
        self.folder = folder

    def write(self, pages_df: DataFrame, settings: ArchiveSettings) -> None:
        """Write a record for each row of ``page_id``, ``url`` and ``html``, ignoring other columns.

        Payloads of at least ``settings.revisit_bytes`` are deduplicated: the page with the smallest
        ID (nulls last) becomes a response record and the others become revisit records. Null
        ``html`` is written as an empty payload, duplicate rows each get a record, and empty input
        produces no WARC files.

        :raises FileExistsError: if the directory already has a manifest
        """
        spark, uri = self.folder.spark, self.folder.uri()
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder} already holds an archive")
        self.folder.make()
        date = f"{settings.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(n, 64)
                for batch in batches
                for n in range(0, len(batch), 64)
            )
            rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                entries = _write_shard(
                    uri,
                    shard,
                    _encode_records(shard_rows, date),
                    date,
                    settings.file_bytes,
                )
                yield pa.RecordBatch.from_pylist(list(entries), schema)

        def assign_shards(sort_keys: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(boundaries.value, key) for key in sort_keys.to_pylist()],
                "int32",
            )

        keyed_df = _add_sort_key(pages_df)
        staging = Scratch(self.folder, "_manifest")
        with create_scratch_dir(spark, "warc") as scratch, session_defaults(
            spark, SHUFFLE_CLEANUP_CONF
        ):
            metadata_df = scratch.store(
                keyed_df.withColumn("size", length("payload")).drop("payload")
            )
            boundaries = spark.sparkContext.broadcast(
                _compute_shard_boundaries(metadata_df, settings)
            )
            markers_df = _find_duplicate_payloads(
                metadata_df, settings.revisit_bytes, scratch
            )
            df = keyed_df.drop("digest").unionByName(
                markers_df, allowMissingColumns=True
            )
            df = df.withColumn(
                "shard", arrow_udf(assign_shards, IntegerType())("place")
            )
            sorted_df = df.repartitionById(
                len(boundaries.value) + 1, "shard"
            ).sortWithinPartitions("shard", "place", isnull("original"))
            sorted_df.mapInArrow(write_shards, MANIFEST_SCHEMA).write.json(
                staging.location.path
            )
        staging.publish(self.folder / "manifest")

    def manifest(self) -> DataFrame:
        """Return one ``MANIFEST_SCHEMA`` row per file. File names sort in record order."""
        return self.folder.spark.read.json(
            (self.folder / "manifest").path, MANIFEST_SCHEMA
        )

    def records(self) -> DataFrame:
        """Return one ``RECORD_SCHEMA`` row per page. Corrupt or truncated files fail the read."""
        uri = self.folder.uri()
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, folder = fs.FileSystem.from_uri(uri)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                remaining = entry["records"]
                with filesystem.open_input_stream(
                    f"{folder}/{entry['file']}", None
                ) as raw:
                    records = warc_format.read_page_records(
                        gzip.GzipFile(fileobj=raw, mode="rb")
                    )
                    for group in batch_by_size(
                        records, _estimate_record_bytes, _READ_BATCH_BYTES
                    ):
                        remaining -= len(group)
                        yield pa.RecordBatch.from_pylist(group, schema)
                if remaining:
                    raise ValueError(
                        f"{entry['file']} does not hold what the manifest says"
                    )

        manifest_df = self.manifest()
        partitioned_df = manifest_df.repartitionByRange(
            manifest_df.count() or 1, "file"
        )
        return partitioned_df.mapInArrow(read_files, RECORD_SCHEMA)

    def pages(self, **derived_cols: Column) -> DataFrame:
        """Return each record's ``page_id``, ``url``, ``record_type``, ``refers_to`` and content.

        ``refers_to`` is the ID of a revisit's original page. The content is ``html`` by default, or
        the given columns derived from ``payload``. Revisits copy the derived columns from their
        response record, so large payloads need not be shuffled.
        """
        derived_cols = derived_cols or {"html": col("payload").cast("string")}
        content = struct(*(value.alias(name) for name, value in derived_cols.items()))
        records_df = self.records().withColumn("content", content).drop("payload")
        records_df = create_scratch_dir(self.folder.spark, "warc-records").store(
            records_df
        )
        responses_df = records_df.where(isnull("original_id"))
        base_cols = ["page_id", "url", "record_type"]
        originals_df = responses_df.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", "content"
        )
        revisits_df = records_df.drop("content").join(originals_df, "original_id")
        return responses_df.selectExpr(
            *base_cols, "bigint(null) AS refers_to", "content.*"
        ).union(revisits_df.select(*base_cols, "refers_to", "content.*"))


def _estimate_record_bytes(record: Mapping) -> int:
    return len(record["payload"]) + _HEADER_BYTES
