"""A sharded block-max index, stored as files in a directory shared by all executors.

Each shard is built by a single task. Searches load one shard at a time, so the full index never
has to fit in the memory of one process.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stitchwork.llm import arrays
from stitchwork.llm.block_max import BlockMaxIndex, SparseVectors
from stitchwork.sources.folders import create_scratch_dir

SHARD_POSTINGS = 8_000_000


@dataclass(frozen=True)
class ShardedIndex:
    """An index stored as an ordered sequence of ``(first entry ID, file URI)`` shards."""

    shards: Sequence[tuple[int, str]]

    def best(
        self, queries: Sequence[SparseVectors], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` entries and their scores for each query row.

        Only positive scores are returned. Ties are broken by lowest entry ID.
        """
        empty_result = np.empty(0, int), np.empty(0)
        results = [
            [empty_result] * (len(query_batch.bounds) - 1) for query_batch in queries
        ]
        for first, uri in self.shards:
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_file(path) as file:
                index = BlockMaxIndex.read(file)
            for query_batch, top_k in zip(queries, results):
                thresholds = np.array(
                    [scores[-1] if len(scores) == k else 0.0 for _, scores in top_k]
                )
                for row, shard_entries, shard_scores in index.search(
                    query_batch, k, thresholds
                ):
                    entries, scores = map(
                        np.concatenate,
                        zip(top_k[row], (first + shard_entries, shard_scores)),
                    )
                    top_indices = np.argsort(-scores, kind="stable")[:k]
                    top_k[row] = entries[top_indices], scores[top_indices]
            del index
        return list(chain.from_iterable(results))


def _collect_entries(
    batches: Iterator[pa.RecordBatch], first: int, bounds: np.ndarray
) -> SparseVectors:
    """Stream batches into preallocated sparse vectors, ordered by entry ID starting at ``first``."""
    entries = SparseVectors(
        np.empty(bounds[-1], "int32"), np.empty(bounds[-1], "float32"), bounds
    )
    for batch in batches:
        terms, batch_offsets = arrays.from_list_array(batch["terms"])
        batch_vectors = SparseVectors(
            terms, arrays.from_list_array(batch["weights"])[0], batch_offsets
        )
        for row, entry in enumerate(np.asarray(batch["entry"]) - first):
            for dest, src in zip(entries.row(entry), batch_vectors.row(row)):
                dest[:] = src
    return entries


def build_index(
    vectors_df: DataFrame, width: int, keys: np.ndarray, sizes: np.ndarray
) -> ShardedIndex:
    """Build a sharded index from rows of ``key``, ``terms`` and ``weights``.

    Entry ``n`` is the row with key ``keys[n]`` and has ``sizes[n]`` terms. ``width`` is the
    vocabulary size.
    """
    if not len(keys):
        return ShardedIndex([])
    index_dir = create_scratch_dir(vectors_df.sparkSession, "index").location
    index_dir.make()
    index_dir_uri = index_dir.uri()
    offsets = arrays.sizes_to_offsets(sizes)
    shard_ids = offsets[:-1] // SHARD_POSTINGS

    def write_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first, stop = np.searchsorted(
            shard_ids, [group_key[0].as_py(), group_key[0].as_py() + 1]
        )
        bounds = offsets[first : stop + 1] - offsets[first]
        index = BlockMaxIndex(_collect_entries(batches, first, bounds), width)
        # Use a unique file per task attempt so that retries do not overwrite each other.
        uri = f"{index_dir_uri}/{uuid.uuid4().hex}"
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(path) as file:
            index.write(file)
        yield pa.record_batch({"first": [first], "uri": [uri]})

    assignments = pa.table(
        {"key": keys, "entry": np.arange(len(keys)), "shard": shard_ids}
    )
    assigned_df = vectors_df.join(
        broadcast(vectors_df.sparkSession.createDataFrame(assignments)), "key"
    )
    by_shard = assigned_df.repartition(int(shard_ids[-1]) + 1, "shard").groupBy("shard")
    manifest_df = by_shard.applyInArrow(write_shard, "first long, uri string")
    return ShardedIndex(sorted(map(tuple, manifest_df.collect())))
