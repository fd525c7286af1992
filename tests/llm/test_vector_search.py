import numpy as np
import pytest
from pyspark.sql.functions import lit

from stitchwork.llm.cover_tree import CoverTree, DualTreeSearch
from stitchwork.llm.vector_search import quantize, top_inner_products
from tests.helpers import assert_rows, evaluate_column_function, make_df


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(sorted(scored)[:k])
        ]
    return results


def vectors(spark, rows, element_type="long"):
    df = make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return df.withColumns(
        {name: lit("other") for name in ("id", "score", "block", "rank")}
    )


def test_results_are_exact_across_blocks_with_many_ties(spark):
    points = np.random.default_rng(1).integers(-2, 3, (400, 4)).tolist()
    points += [[2, 2, 2, 2]] * 150 + [
        [],
        [1],
        [0, 0, 0, 0, 7],
        [2**30 + 1] * 4,
        [2**30 - 1] * 4,
    ]
    data = list(enumerate(points))
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (900, None),
        (901, [9, None, 9, 9]),
        (902, [2**62] * 4),
    ]
    vectors_df = vectors(spark, data + invalid_rows + data[:9])
    queries = data[::9] + data[-2:]
    result_df = top_inner_products(
        vectors(spark, queries + invalid_rows), vectors_df, 7, 40, leaf_size=4
    )
    assert_rows(result_df, brute_force_top_k(queries, data, 7))


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_neighbors_when_k_exceeds_row_count(spark, count):
    data = [(n, [n / 2, -1.0]) for n in range(count)]
    vectors_df = vectors(spark, data, "float")
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k(data, data, 20),
    )


def test_clustered_vectors_are_mostly_pruned():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(40, size=4000)] + rng.normal(
        scale=0.01, size=(4000, 16)
    )
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[:400], points[:400], leaf_size=4)
    search = DualTreeSearch(query_tree, CoverTree.build(ids, points, leaf_size=32), k=5)
    scores = points[query_tree.ids] @ points.T
    scores[np.arange(400), query_tree.ids] = -np.inf
    assert (search.ids == np.argsort(-scores)[:, :5]).all()
    assert search.scored < 0.15 * scores.size


def test_every_node_covers_its_points_and_shares_its_centre_with_a_child():
    points = np.random.default_rng(3).normal(size=(500, 8))
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(500), points, leaf_size=5).to_bytes()
    )
    for node, radius in enumerate(tree.radii):
        node_vectors = tree.vectors[tree.points(node)]
        children = tree.below(node)
        assert np.linalg.norm(node_vectors - node_vectors[0], axis=1).max() == radius
        assert len(node_vectors) <= 5 or tree.starts[children[0]] == tree.starts[node]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    inputs = [[0.5, -0.01], [], None, [None], [float("nan")], [1.0, -float("inf")]]
    actual = evaluate_column_function(
        spark, lambda vector: quantize(vector, 64), inputs, "array<float>"
    )
    assert actual == [[32, -1], [], None, None, None, None]
