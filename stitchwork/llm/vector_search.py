"""Exact top-k maximum inner product search.

Queries and data are partitioned into blocks of bounded size, and each block is indexed once as a
cover tree. A dual-tree search runs on every pair of query and data trees, and Spark keeps the top
``k`` per query both before and after the shuffle that merges the results.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stitchwork.llm import arrays
from stitchwork.llm.cover_tree import CoverTree, DualTreeSearch

_COMPONENTS_PER_BLOCK = 1 << 21


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def _filter_valid_vectors(vectors_df: DataFrame, element_type: str) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS id", f"embedding::array<{element_type}> AS vector"
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed_df.filter(
        isnotnull("id")
        & (squared_norm < (2.0**63 if element_type == "long" else 1e300))
    )


def _build_trees(
    vectors_df: DataFrame, num_blocks: int, num_dims: int, leaf_size: int
) -> DataFrame:
    def build_tree(block: pa.Table) -> pa.Table:
        values, offsets = arrays.from_list_array(block["vector"])
        vectors = np.zeros((len(block), num_dims), values.dtype)
        vectors[np.arange(num_dims) < np.diff(offsets)[:, None]] = values
        tree = CoverTree.build(np.asarray(block["id"]), vectors, leaf_size)
        return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})

    blocks_df = vectors_df.distinct().withColumn(
        "block", pmod(xxhash64("id", "vector"), lit(num_blocks))
    )
    by_block = blocks_df.repartition(num_blocks, "block").groupBy("block")
    return by_block.applyInArrow(build_tree, "block long, tree binary")


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    block_rows: int = 8192,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. A query
    never matches its own id, and ties are broken by the smaller id. Scores are exact longs if both
    inputs have integer embeddings, and doubles otherwise. Shorter vectors are zero-padded.

    A row is skipped if its id, its vector or any component is null, or if its squared norm is not
    a finite value of the score type. Duplicate rows are dropped, and queries with the same id
    share one ranking.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries_df, data_df)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_dfs = [_filter_valid_vectors(df, score_type) for df in (queries_df, data_df)]
    shapes = [df.agg(F.count("*"), F.max(size("vector"))).first() for df in valid_dfs]
    num_dims = max(1, *(max_size or 0 for _, max_size in shapes))
    rows_per_block = max(1, min(block_rows, _COMPONENTS_PER_BLOCK // num_dims))
    num_query_blocks, num_data_blocks = (
        count // rows_per_block + 1 for count, _ in shapes
    )

    def replicate_trees(
        trees_df: DataFrame, block_col: str, num_blocks: int
    ) -> DataFrame:
        return trees_df.withColumn(
            block_col, explode(expr(f"sequence(0L, {num_blocks - 1}L)"))
        )

    def search_tree_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["queries"], batch["data"]):
                query_tree, data_tree = (
                    CoverTree.from_bytes(tree.as_py()) for tree in pair
                )
                top_k = DualTreeSearch(query_tree, data_tree, k)
                query_ids = np.repeat(query_tree.ids, top_k.filled.sum(axis=1))
                columns = [
                    query_ids,
                    top_k.ids[top_k.filled],
                    top_k.scores[top_k.filled],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    query_trees_df = _build_trees(
        valid_dfs[0], num_query_blocks, num_dims, leaf_size
    ).toDF("query_block", "queries")
    data_trees_df = _build_trees(
        valid_dfs[1], num_data_blocks, num_dims, leaf_size
    ).toDF("data_block", "data")
    pairs_df = replicate_trees(query_trees_df, "data_block", num_data_blocks).join(
        replicate_trees(data_trees_df, "query_block", num_query_blocks).hint("merge"),
        ["query_block", "data_block"],
    )
    candidates_df = pairs_df.mapInArrow(
        search_tree_pairs, f"query_id long, vec_id long, score {score_type}"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
