"""Removes substrings that occur in an earlier document, using an incremental suffix array index.

The index is a logarithmic family of suffix arrays (Bentley and Saxe, "Decomposable searching
problems", 1980). Each new batch gets a suffix array, which is merge-scanned against every level.
Levels of equal size are merged like carries in a binary counter, so after ``n`` batches there is
one level per set bit of ``n``, and each suffix has been rewritten at most ``log2(n)`` times.

Each array is sharded by a hash of the suffix head (its first ``depth`` bytes) and stored as a
bucketed table, so only the new batch is shuffled. Its blocks are deduplicated locally first, so
each block shuffles only one suffix per distinct head.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    percentile_approx,
)
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stitchwork.functions.text import to_sql_literal
from stitchwork.llm import arrays
from stitchwork.llm.corpus import Corpus
from stitchwork.llm.occurrences import (
    Occurrences,
    RepeatPolicy,
    count_covered_positions,
    find_repeated_spans,
    plan_shards,
)
from stitchwork.llm.spans import (
    SPAN_SCHEMA,
    Spans,
    remove_spans,
    merge_spans,
    unpack_spans,
)
from stitchwork.llm.suffix_arrays import (
    PAGE_SCHEMA,
    MergeScanResult,
    Suffixes,
    merge_scan,
    sample_suffixes,
)
from stitchwork.llm.words import sliding_uint64, slice_batches, to_byte_buffer
from stitchwork.sources.folders import (
    SHUFFLE_CLEANUP_CONF,
    Location,
    Scratch,
    create_scratch_dir,
)
from stitchwork.sources.settings import session_defaults

_SCAN_SCHEMA = f"kind string, shard long, {PAGE_SCHEMA}, {SPAN_SCHEMA}"
_ROW_KINDS = ("page", "matched", "doubtful")
_SUFFIXES_PER_BLOCK = 1 << 18
_SUFFIXES_PER_SHARD = 1 << 18
_SUFFIXES_PER_PAGE = 128


@dataclass(frozen=True)
class _IndexLayout:
    """Settings shared by all levels of an index, and the methods that run on executors."""

    length: int
    depth: int
    shards: int
    buckets: int

    def _shard(self, values: np.ndarray) -> np.ndarray:
        return (arrays.mix64(values.view(np.uint64)) % np.uint64(self.shards)).view(
            np.int64
        )

    def _rows(self, scan: MergeScanResult, schema: pa.Schema) -> pa.Table:
        chunks = sliding_uint64(scan.kept.heads.view(np.uint8))
        first_chunks = chunks[:: self.depth]
        last_chunks = chunks[self.depth - 8 :: self.depth]
        shard_ids = self._shard(arrays.mix64(first_chunks) + last_chunks)
        order = np.argsort(shard_ids, kind="stable")
        page_starts = np.arange(0, len(order), _SUFFIXES_PER_PAGE)
        offsets = np.union1d(arrays.find_run_offsets(shard_ids[order]), page_starts)
        parts = [
            {"shard": shard_ids[order[offsets[:-1]]]}
            | scan.kept.take(order).to_pages(offsets)
        ]
        for spans in scan.matched.windows(self.length), scan.doubtful.windows():
            keys, span_lists = spans.by_key().columns
            parts.append(
                {
                    "shard": self._shard(np.asarray(keys)),
                    "key": keys,
                    "spans": span_lists,
                }
            )
        tables = []
        for kind, part in zip(_ROW_KINDS, parts):
            num_rows = len(part["shard"])
            null_columns = {
                field.name: pa.nulls(num_rows, field.type) for field in schema
            }
            tables.append(
                pa.table(
                    null_columns | part | {"kind": pa.repeat(kind, num_rows)}, schema
                )
            )
        return pa.concat_tables(tables)

    def sort_blocks(
        self, batches: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Build a sharded suffix array for each block of texts."""
        sampled_suffixes = (
            part
            for batch in slice_batches(batches)
            for part in sample_suffixes(batch, self.length, self.depth)
        )
        for parts in arrays.batch_by_size(
            sampled_suffixes, lambda part: len(part.keys), _SUFFIXES_PER_BLOCK
        ):
            block = Suffixes.joined(parts)
            scan = merge_scan(block, np.ones(len(block.keys), bool))
            yield from self._rows(scan, schema).to_batches()

    def scan_shard(self, table: pa.Table, schema: pa.Schema) -> pa.Table:
        """Merge one shard's suffix arrays, passing through matches already found within blocks."""
        is_page = pc.equal(table["kind"], "page")
        pages = table.filter(is_page)
        matches = table.filter(pc.invert(is_page))
        is_new = np.repeat(
            np.asarray(pages["new"]), pc.list_value_length(pages["keys"])
        )
        scan = merge_scan(Suffixes.from_pages(pages, self.depth), is_new)
        return pa.concat_tables(
            [self._rows(scan, schema), matches.select(schema.names).cast(schema)]
        )

    def doubtful_windows(self, batch: pa.RecordBatch) -> Occurrences:
        (data, offsets), spans = to_byte_buffer(batch["text"]), Spans.of(batch["spans"])
        positions = arrays.ranges(
            offsets[spans.owners] + spans.starts, spans.stops - spans.starts
        )
        return Occurrences.of_windows(
            data, offsets, np.asarray(batch["key"]), positions, self.length
        )


class SuffixIndex:
    """A suffix array index stored in a directory, created if missing. Batches are added atomically.

    Input DataFrames have a unique long ``key`` and a ``text`` column. A smaller key means an
    earlier document, regardless of its batch. An existing index keeps its stored settings.

    :param capacity: approximate total text size in bytes, which determines the number of shards
    :param length: minimum match length in bytes
    :param depth: number of leading bytes by which suffixes are sorted
    """

    def __init__(
        self, index_dir: Location, capacity: int, length: int = 50, depth: int = 24
    ):
        if not 8 <= depth <= length < 1 << 15:
            raise ValueError("it must hold that 8 <= depth <= length < 32768")
        self._folder = index_dir
        self._spark = index_dir.spark
        settings_file = index_dir / "index.json"
        if not settings_file.exists():
            estimated_suffixes = 2 * capacity / (length - depth + 2)
            layout = _IndexLayout(
                length,
                depth,
                *plan_shards(self._spark, estimated_suffixes, _SUFFIXES_PER_SHARD),
            )
            settings_file.write_text(json.dumps(asdict(layout)))
        self._layout = _IndexLayout(**json.loads(settings_file.read_text()))
        self._batches = sum(name.startswith("batch-") for name in index_dir.names())
        self._own_levels: dict[int, Scratch] = {}

    def levels(self) -> dict[int, int]:
        """Return each level's size in batches, keyed by the batch number that completed it."""
        sizes = [
            1 << bit
            for bit in range(self._batches.bit_length())
            if self._batches >> bit & 1
        ]
        return {self._batches // size * size: size for size in sizes}

    def _read_level(self, batch_number: int) -> DataFrame:
        """Read a level via a short-lived table, as Spark only gets bucketing from the catalog."""
        level_dir = (
            self._folder / (self._folder / f"batch-{batch_number}/level").read_text()
        )
        table_name = f"suffixes_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} (shard long, {PAGE_SCHEMA}) USING parquet "
            f"CLUSTERED BY (shard) INTO {self._layout.buckets} BUCKETS "
            f"LOCATION {to_sql_literal(level_dir.path)}"
        )
        try:
            return self._spark.table(table_name).withColumn("kind", lit("page"))
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _write(self, scan_df: DataFrame, staging_dir: Location) -> None:
        table_name = f"suffixes_{uuid.uuid4().hex}"
        writer = scan_df.write.partitionBy("kind").bucketBy(
            self._layout.buckets, "shard"
        )
        with session_defaults(self._spark, SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(
                table_name, "parquet", path=staging_dir.path, compression="zstd"
            )
        self._spark.sql(f"DROP TABLE {table_name}")
        for kind in _ROW_KINDS:
            (staging_dir / f"kind={kind}").make()

    def scan(self, texts_df: DataFrame) -> DataFrame:
        """Return the new level and the matches that adding this batch would produce."""
        layout = self._layout
        schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))
        blocks_df = texts_df.mapInArrow(
            lambda batches: layout.sort_blocks(batches, schema), _SCAN_SCHEMA
        )
        input_dfs = [
            blocks_df.repartition(layout.buckets, "shard").withColumn("new", lit(True))
        ]
        for batch_number in self.levels():
            should_merge = lit(batch_number in self._carried())
            input_dfs.append(
                self._read_level(batch_number).withColumn("new", should_merge)
            )
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), input_dfs
        )
        by_shard = combined_df.groupBy("shard")
        return by_shard.applyInArrow(
            lambda table: layout.scan_shard(table, schema), _SCAN_SCHEMA
        )

    def _carried(self) -> list[int]:
        """Return the levels to merge with the next batch: sizes 1, 2, 4, ... until one is missing."""
        next_batch = self._batches + 1
        return [
            batch_number
            for batch_number, size in self.levels().items()
            if size < next_batch & -next_batch
        ]

    def add(self, texts_df: DataFrame) -> None:
        """Index a batch and record substring matches within it and against earlier batches.

        Merged levels are deleted if this instance wrote them; otherwise they are no longer read.
        """
        batch_number = self._batches + 1
        merged_levels = self._carried()
        staging = Scratch(self._folder, "_draft")
        level = Scratch(self._folder, "level")
        self._write(self.scan(texts_df.select("key", "text")), staging.location)
        (staging.location / "kind=page").move_to(level.location)
        (staging.location / "level").write_text(level.location.name)
        staging.publish(self._folder / f"batch-{batch_number}")
        self._batches, self._own_levels[batch_number] = batch_number, level
        for obsolete_level in self._own_levels.keys() & merged_levels:
            self._own_levels.pop(obsolete_level).discard()

    def discard_levels(self) -> None:
        """Delete the levels this instance wrote. Matches remain, but no more batches can be added."""
        while self._own_levels:
            self._own_levels.popitem()[1].discard()

    def _findings(self, kind: str) -> DataFrame:
        paths = [
            f"{self._folder}/batch-{n + 1}/kind={kind}" for n in range(self._batches)
        ]
        return self._spark.read.schema(SPAN_SCHEMA).parquet(*paths)

    def repeats(self, texts_df: DataFrame) -> DataFrame:
        """Return the maximal duplicate ``spans`` of each document that repeats an earlier one.

        :param texts_df: all texts added to the index, used to verify and extend partial matches
        """
        with create_scratch_dir(self._spark, "doubtful") as scratch:
            candidates_df = scratch.store(merge_spans(self._findings("doubtful")))
            verified_df = find_repeated_spans(
                texts_df.join(candidates_df, "key"),
                self._layout.doubtful_windows,
                RepeatPolicy.AFTER_FIRST_DOCUMENT,
                (0, self._layout.length),
                count_covered_positions(candidates_df),
            )
            repeats_df = merge_spans(verified_df.unionByName(self._findings("matched")))
            return create_scratch_dir(self._spark, "repeats").store(repeats_df)


def _remove_byte_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = []
    for batch in slice_batches([pa.record_batch({"text": text, "spans": spans})]):
        (data, offsets), row_spans = to_byte_buffer(batch["text"]), Spans.of(
            batch["spans"]
        )
        row_starts = offsets[row_spans.owners]
        buffer_spans = Spans(
            row_spans.owners,
            row_starts + row_spans.starts,
            row_starts + row_spans.stops,
        )
        chunks.append(remove_spans(data, offsets, buffer_spans))
    return pa.concat_arrays(chunks)


def find_repeated_bytes(
    docs_df: DataFrame, length: int = 50, depth: int = 24, batches: int = 7
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also
    occurs in an earlier document. Matches are evaluated on the original input, and repeats within
    a document are kept. A span boundary may split a multi-byte character. The result does not
    depend on the number of ``batches``.

    Null text is treated as empty. Null and duplicate ids are ordered as described in
    :class:`Corpus`, and other columns are ignored.
    """
    corpus = Corpus(docs_df)
    quantiles = [i / batches for i in range(batches)]
    split_keys = corpus.ids.agg(percentile_approx("key", quantiles)).first()[0] or []
    with create_scratch_dir(corpus.spark, "suffixes") as scratch:
        index = SuffixIndex(scratch.location, corpus.size, length, depth)
        for lower, upper in pairwise([None, *sorted(set(split_keys[1:])), None]):
            batch_df = (
                corpus.texts
                if lower is None
                else corpus.texts.where(col("key") >= lower)
            )
            index.add(batch_df if upper is None else batch_df.where(col("key") < upper))
        index.discard_levels()
        repeats_df = index.repeats(corpus.texts)
    return corpus.report(repeats_df).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        unpack_spans(col("spans")).alias("removed"),
        arrow_udf(_remove_byte_spans, BinaryType())("text", "spans").alias("kept"),
    )
