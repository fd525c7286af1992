"""Find the positions in a corpus whose fingerprint also occurs elsewhere.

Occurrences are shuffled as arrays, with one row per shard and input block. Each block is first
deduplicated map-side, and the occurrences resolved there are partitioned by document instead of by
fingerprint. This avoids skew: even a passage repeated in a third of the corpus is sent to its
fingerprint's shard only once per block.

A fingerprint consists of two independent 64-bit hashes. One selects the shard and the other is
compared within it. Shards have a fixed size, so the false positive probability per position stays
below 1e-13 at any scale.
"""

from collections.abc import Callable, Iterable, Iterator
from enum import Enum, auto
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stitchwork.llm import arrays
from stitchwork.llm.spans import SPAN_SCHEMA, Spans, merge_spans
from stitchwork.llm.words import slice_batches

_OCCURRENCES_PER_BLOCK = 1 << 19
_OCCURRENCES_PER_SHARD = 1 << 19
_SHARDS_PER_TASK = 16
_RESOLVED_HASH = np.uint64(0)


class RepeatPolicy(Enum):
    """Which occurrences of a repeated fingerprint are reported."""

    ALL = auto()
    AFTER_FIRST = auto()
    AFTER_FIRST_DOCUMENT = auto()


class Occurrences(NamedTuple):
    routes: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_windows(
        cls,
        values: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        positions: np.ndarray,
        width: int,
    ) -> "Occurrences":
        """Fingerprint the windows of ``width`` values starting at ``positions`` in a ragged array."""
        rows = np.searchsorted(offsets, positions, "right") - 1
        return cls(
            arrays.hash_spans(values, positions, width, arrays.OTHER_BASE),
            arrays.hash_spans(values, positions, width) | np.uint64(1),
            keys[rows],
            (positions - offsets[rows]).astype(np.int32),
        )


def plan_shards(
    spark: SparkSession, num_items: float, items_per_shard: int
) -> tuple[int, int]:
    """Return the number of bounded-size shards needed and the number of tasks to process them."""
    num_shards = int(num_items // items_per_shard) + 1
    num_tasks = max(
        min(num_shards, 2 * spark.sparkContext.defaultParallelism),
        num_shards // _SHARDS_PER_TASK,
    )
    return max(num_shards, 8 * num_tasks), num_tasks


def _classify_occurrences(
    hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray, policy: RepeatPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of occurrences to report, and the subset an earlier one makes redundant."""
    order = np.argsort(hashes)
    sizes = np.diff(arrays.find_run_offsets(hashes[order]))
    duplicates = order[np.repeat(sizes > 1, sizes)]
    group_offsets = arrays.sizes_to_offsets(sizes[sizes > 1])
    is_later = keys[duplicates] != arrays.reduce_per_run(
        np.minimum, keys[duplicates], group_offsets
    )
    if policy is not RepeatPolicy.AFTER_FIRST_DOCUMENT:
        first_doc_starts = np.where(
            is_later, np.iinfo(np.int32).max, starts[duplicates]
        )
        is_later = first_doc_starts != arrays.reduce_per_run(
            np.minimum, first_doc_starts, group_offsets
        )
    return (
        duplicates if policy is RepeatPolicy.ALL else duplicates[is_later]
    ), duplicates[is_later]


def _partition_by_shard(
    block: Occurrences, policy: RepeatPolicy, num_shards: int
) -> pa.RecordBatch:
    resolved, redundant = _classify_occurrences(
        block.hashes, block.keys, block.starts, policy
    )
    unresolved = np.delete(np.arange(len(block.keys)), redundant)
    partition_hashes = [
        block.routes[unresolved],
        arrays.mix64(block.keys[resolved].view(np.uint64)),
    ]
    shard_ids = (np.concatenate(partition_hashes) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    hashes = np.concatenate(
        [block.hashes[unresolved], np.full(len(resolved), _RESOLVED_HASH)]
    )
    order = np.argsort(shard_ids, kind="stable")
    indices = np.concatenate([unresolved, resolved])[order]
    offsets = arrays.find_run_offsets(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int64),
            "hashes": arrays.to_list_array(hashes[order], offsets),
            "keys": arrays.to_list_array(block.keys[indices], offsets),
            "starts": arrays.to_list_array(block.starts[indices], offsets),
        }
    )


def find_repeated_spans(
    texts_df: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    policy: RepeatPolicy,
    span_offsets: tuple[int, int],
    estimated_count: float,
) -> DataFrame:
    """Return the merged spans around reported occurrences, for each document that has any.

    :param extract_occurrences: function that returns the occurrences in a batch of ``texts_df``
    :param span_offsets: start and stop of an occurrence's span, relative to its position
    :param estimated_count: approximate number of occurrences, used to choose the number of shards
    """
    num_shards, num_tasks = plan_shards(
        texts_df.sparkSession, estimated_count, _OCCURRENCES_PER_SHARD
    )

    def shard_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        occurrences = map(extract_occurrences, slice_batches(batches))
        for parts in arrays.batch_by_size(
            occurrences, lambda part: len(part.keys), _OCCURRENCES_PER_BLOCK
        ):
            yield _partition_by_shard(
                Occurrences(*map(np.concatenate, zip(*parts))), policy, num_shards
            )

    def find_shard_spans(shard: pa.Table) -> pa.Table:
        hashes, keys, starts = (
            arrays.from_list_array(column)[0] for column in shard.columns[1:]
        )
        is_reported = hashes.view(np.uint64) == _RESOLVED_HASH
        unresolved = np.flatnonzero(~is_reported)
        matches, _ = _classify_occurrences(
            hashes[unresolved], keys[unresolved], starts[unresolved], policy
        )
        is_reported[unresolved[matches]] = True
        positions = starts[is_reported].astype(np.int64)
        return pa.table(
            Spans(
                keys[is_reported],
                np.maximum(positions + span_offsets[0], 0),
                positions + span_offsets[1],
            ).by_key()
        )

    blocks_df = texts_df.mapInArrow(
        shard_occurrences,
        "shard long, hashes array<long>, keys array<long>, starts array<int>",
    )
    by_shard = blocks_df.repartition(num_tasks, "shard").groupBy("shard")
    return merge_spans(by_shard.applyInArrow(find_shard_spans, SPAN_SCHEMA))


def count_covered_positions(spans_df: DataFrame) -> int:
    """Return the total length of all spans in the DataFrame."""
    length_expr = "aggregate(spans, 0L, (n, span) -> n + (span & 4294967295) - shiftright(span, 32))"
    return spans_df.selectExpr(f"sum({length_expr})").first()[0] or 0
