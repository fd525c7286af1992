"""Cluster near-duplicate documents with MinHash LSH, without enumerating all pairs in a cluster.

1. Documents with identical shingle sets are linked to the first one, and only that one is
   processed further.
2. Documents that share an LSH bucket are *candidates*. Each is compared with its *pivot*, the first
   document in any of its buckets, in a block of bounded size. This connects a cluster in linear
   time.
3. Buckets that still span several components are split into tiles. Packed b-bit signatures
   prefilter the cross-component pairs, and the pairs that pass are compared too. Candidates with
   the same pivot share many buckets, so they are prefiltered once, as a separate bucket.

Matches are always verified on the full shingle sets, and only edges that merge two components are
emitted. Every candidate pair is therefore either compared or already connected. Only step 3 can be
superlinear: its cost per bucket is the number of members outside the largest component times the
bucket size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stitchwork.llm import arrays
from stitchwork.llm.corpus import Corpus
from stitchwork.llm.minhash import SKETCH_SCHEMA, MinHash
from stitchwork.llm.words import slice_batches
from stitchwork.operators.components import connected_components
from stitchwork.sources.folders import Scratch, create_scratch_dir

# Approximate block size limits, in documents and in shingles. The first limit reached applies.
_BLOCK_DOCUMENTS = 256
_BLOCK_SHINGLES = 1 << 18
_OUTPUT_ROWS = 10_000


def _apply_per_cell(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], names: tuple[str, ...]
) -> DataFrame:
    """Apply ``func`` to the rows of each ``cell`` and return its output as long columns."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(len, map(func, arrays.rebatch_by_key(batches, "cell")))
        for chunk in arrays.batch_by_size(results, len, _OUTPUT_ROWS):
            yield pa.record_batch(list(np.concatenate(chunk).T), list(names))

    partitioned_df = df.repartition("cell").sortWithinPartitions("cell", "key")
    return partitioned_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in names)
    )


def _link_duplicate_groups(
    cell: pa.RecordBatch, minhash: MinHash, min_estimate: float
) -> np.ndarray:
    """Return edges that merge the components in a cell that share a near-duplicate pair."""
    old_labels = np.asarray(cell["component"])
    pair_mask = np.triu(
        (minhash.estimates(cell["signature"]) >= min_estimate)
        & (old_labels[:, None] != old_labels)
    )
    if not pair_mask.any():
        return np.empty((0, 2), np.int64)
    shingles, offsets = minhash.sets(cell["text"])
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_row = np.zeros(len(vocabulary), np.int32)
    new_labels = old_labels.copy()
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        others = np.flatnonzero(pair_mask[row] & (new_labels != new_labels[row]))
        if not len(others):
            continue
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        other_shingles = shingles[arrays.ranges(offsets[others], sizes[others])]
        in_row[row_shingles] = 1
        overlap = np.add.reduceat(
            in_row[other_shingles],
            arrays.sizes_to_offsets(sizes[others])[:-1],
            dtype=np.int64,
        )
        in_row[row_shingles] = 0
        is_duplicate = 100 * overlap >= minhash.percent * (
            sizes[row] + sizes[others] - overlap
        )
        labels_to_merge = np.append(new_labels[others[is_duplicate]], new_labels[row])
        new_labels[np.isin(new_labels, labels_to_merge)] = labels_to_merge.min()
    return np.column_stack([new_labels, old_labels])[new_labels != old_labels]


def _prefilter_candidates(
    tile: pa.RecordBatch, minhash: MinHash, min_estimate: float
) -> np.ndarray:
    """Assign each document in a tile to the cells where it is compared with likely duplicates."""
    components = np.asarray(tile["component"])
    sides = np.asarray(tile["side"])
    is_eligible = (components[:, None] != components) & (sides[:, None] != sides)
    pair_mask = is_eligible & (minhash.estimates(tile["signature"]) >= min_estimate)
    if not pair_mask.any():
        return np.empty((0, 3), np.int64)
    blocks = np.asarray(tile["block"])
    order = np.argsort(blocks)
    block_starts = arrays.find_run_offsets(blocks[order])[:-1]
    rows, partners = np.nonzero(
        np.logical_or.reduceat(pair_mask[:, order], block_starts, axis=1)
    )
    # Block IDs are hashes, so their sum identifies the unordered pair of blocks.
    cells = blocks[rows] + blocks[order[block_starts[partners]]]
    return np.column_stack([np.asarray(tile["key"])[rows], components[rows], cells])


def _copies(sketches_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return an edge to each exact duplicate from the first document with the same shingle set."""
    digests_df = sketches_df.groupBy("digest").agg(
        F.min("key").alias("a"), F.max("key").alias("last")
    )
    duplicate_digests_df = scratch.store(digests_df.filter("a != last").drop("last"))
    return (
        sketches_df.join(duplicate_digests_df, "digest")
        .selectExpr("a", "key AS b")
        .filter("a != b")
    )


def _find_bucket_collisions(sketches_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of non-singleton buckets, with the bucket's minimum key as ``pivot``."""
    members_df = sketches_df.select("key", explode("buckets").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("key").alias("pivot"), F.max("key").alias("last")
    )
    return members_df.join(
        scratch.store(buckets_df.filter("pivot != last").drop("last")), "bucket"
    )


def _assign_blocks(candidates_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign candidates to blocks, salting each pivot enough to keep its blocks bounded in size."""
    num_blocks = greatest(
        count("*") / _BLOCK_DOCUMENTS, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    splits_df = scratch.store(
        candidates_df.groupBy("pivot").agg(ceil(num_blocks).alias("splits"))
    )
    block_id = xxhash64("pivot", pmod(xxhash64("key"), "splits")).alias("block")
    return candidates_df.join(splits_df, "pivot").select(
        "key", "pivot", "signature", block_id
    )


def _build_tiles(
    members_df: DataFrame, blocks_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Split buckets with multiple components into tiles that cover all cross-component pairs.

    A bucket's largest component is split into ``inner`` slices and the rest into ``outer`` slices.
    A tile is a pair of slices, at least one of them outer. Members with the same ``side`` do not
    need to be compared here.
    """
    sizes_df = members_df.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("side").alias("low"),
        F.max("side").alias("high"),
    )
    buckets_df = sizes_df.groupBy("bucket").agg(
        (F.min("low") != F.max("high")).alias("two_sided"),
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil(F.max("size") / _BLOCK_DOCUMENTS).alias("inner"),
        ceil((F.sum("size") - F.max("size")) / _BLOCK_DOCUMENTS).alias("outer"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    unresolved_buckets_df = scratch.store(
        buckets_df.filter(col("two_sided") & (num_outer > 0))
    )
    unresolved_members_df = members_df.join(unresolved_buckets_df, "bucket").join(
        blocks_df, "key"
    )
    in_largest = col("component") == col("largest")
    key_hash = xxhash64("key")
    slice_id = when(in_largest, num_outer + pmod(key_hash, num_inner)).otherwise(
        pmod(key_hash, num_outer)
    )
    partners = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    paired_df = unresolved_members_df.withColumn("partner", explode(partners)).filter(
        col("partner") != slice_id
    )
    tile_id = xxhash64(
        "bucket", least(slice_id, "partner"), greatest(slice_id, "partner")
    )
    return paired_df.select(
        tile_id.alias("cell"), "key", "component", "side", "block", "signature"
    )


def _cluster_near_duplicates(corpus: Corpus, minhash: MinHash) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component`` for each document with at least one word.

    ``component`` is the minimum key in the document's cluster.
    """
    min_estimate = minhash.least_estimate()
    with create_scratch_dir(corpus.spark, "minhash") as scratch:
        sketches_df = scratch.store(
            corpus.texts.mapInArrow(
                lambda batches: map(minhash.sketch, slice_batches(batches)),
                SKETCH_SCHEMA,
            )
        )
        exact_edges_df = scratch.store(_copies(sketches_df, scratch))
        deduped_df = sketches_df.join(
            exact_edges_df.selectExpr("b AS key"), "key", "left_anti"
        )
        members_df = scratch.store(_find_bucket_collisions(deduped_df, scratch))
        pivots_df = members_df.groupBy("key").agg(F.min("pivot").alias("pivot"))
        candidate_sketches_df = pivots_df.join(
            sketches_df.select("key", "n_shingles", "signature"), "key"
        )
        candidates_df = scratch.store(corpus.texts_of(candidate_sketches_df))
        blocks_df = scratch.store(_assign_blocks(candidates_df, scratch))

        def find_edges(assignments_df: DataFrame) -> DataFrame:
            cells_df = assignments_df.distinct().join(
                candidates_df.select("key", "signature", "text"), "key"
            )
            return _apply_per_cell(
                cells_df,
                lambda cell: _link_duplicate_groups(cell, minhash, min_estimate),
                ("a", "b"),
            )

        pivot_cells_df = blocks_df.selectExpr(
            "explode(array(key, pivot)) AS key", "block AS cell"
        )
        initial_labels_df = scratch.store(
            connected_components(
                find_edges(pivot_cells_df.withColumn("component", col("key"))), scratch
            )
        )
        sides_df = _labelled(
            blocks_df.selectExpr("key", "pivot AS side"), initial_labels_df
        )
        pivot_buckets_df = sides_df.selectExpr(
            "key", "xxhash64(side)", "key", "component"
        )
        all_members_df = scratch.store(
            members_df.select("key", "bucket")
            .join(sides_df, "key")
            .union(pivot_buckets_df)
        )
        assignments_df = _apply_per_cell(
            _build_tiles(all_members_df, blocks_df, scratch),
            lambda tile: _prefilter_candidates(tile, minhash, min_estimate),
            ("key", "component", "cell"),
        )
        final_labels_df = connected_components(
            exact_edges_df.union(initial_labels_df).union(find_edges(assignments_df)),
            scratch,
        )
        clusters_df = _labelled(
            sketches_df.select("key", "n_shingles"), final_labels_df
        )
        return create_scratch_dir(corpus.spark, "groups").store(clusters_df)


def _labelled(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_df = df.join(labels.toDF("key", "component"), "key", "left")
    return labelled_df.withColumn("component", coalesce("component", "key"))


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Assign each row to a cluster of transitively connected near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the ID of the first document in the
    cluster) and ``kept`` (whether this row is that document).

    Text that is null or has no words has no shingles and never matches. Null and duplicate IDs are
    ordered as described in :class:`Corpus`. Other input columns are ignored.
    """
    corpus = Corpus(docs)
    clusters_df = _cluster_near_duplicates(corpus, minhash).join(
        corpus.ids.toDF("component", "first_id"), "component"
    )
    return corpus.report(clusters_df).selectExpr(
        "doc_id",
        "coalesce(n_shingles, 0) AS n_shingles",
        "if(component IS NULL, doc_id, first_id) AS component_id",
        "coalesce(component = key, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, preserving all columns."""
    corpus = Corpus(docs)
    return corpus.without(
        _cluster_near_duplicates(corpus, minhash).filter("key != component"),
        repeated_rows=False,
    )
