import io
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stitchwork.llm import arrays, sharded_index
from stitchwork.llm.arrays import sizes_to_offsets
from stitchwork.llm.block_max import BlockMaxIndex, SparseVectors
from stitchwork.llm.toxicity import THRESHOLD, fit_toxicity
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm.corpora import documents, random_words, add_conflicting_columns

# Synthetic placeholders for insults.
INSULTS = [f"zork{letter}" for letter in "abcdefgh"]


def generate_documents(count, seed):
    """Yield (doc_id, text, label) rows. Every fifth text is toxic, with one insult per 30 words."""
    rng = random.Random(seed)
    vocabulary = random_words(random.Random(0), 2000)
    for doc_id in range(count):
        words = rng.choices(vocabulary, k=rng.randint(60, 300))
        is_toxic = doc_id % 5 == 0
        words += rng.choices(INSULTS, k=is_toxic * (len(words) // 30))
        yield doc_id, " ".join(rng.sample(words, len(words))), int(is_toxic)


def fit_model(spark, rows, labels, **options):
    labels_df = make_df(spark, labels, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, rows), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    train_rows = list(generate_documents(600, seed=1))
    rows = [row[:2] for row in train_rows]
    labels = [row[::2] for row in train_rows]
    edge_case_rows = [(None, "zorka"), (700, None), rows[0]]
    invalid_labels = [(None, 1), (1, None), (2, 7)]
    return fit_model(
        spark,
        rows + edge_case_rows,
        labels + invalid_labels + labels[:5] + [(700, 0), (701, 1)],
    )


def test_classifies_unseen_texts_with_evidence_and_calibrated_scores(spark, model):
    test_rows = list(generate_documents(400, seed=2))
    scored_rows = sorted(
        collect_rows(model.score(documents(spark, [row[:2] for row in test_rows])))
    )
    scores = np.array([row[1] for row in scored_rows])
    labels = np.array([row[2] for row in test_rows])
    assert ((scores >= THRESHOLD) == labels).mean() >= 0.99
    assert ((scores - labels) ** 2).mean() < 0.01
    for neighbour in scored_rows[0][2]:
        assert neighbour["doc_id"] % 5 == 0 and neighbour["toxic"] == 1
        assert 0.5 < neighbour["similarity"] <= 1


def test_filters_by_insult_density_and_keeps_edge_case_texts(spark, model):
    filler = " ".join(random_words(random.Random(3), 60_000))
    clean_rows = [(1, None), (2, ""), (2, ""), (None, "?!"), (4, f"{filler} zorka")]
    toxic_rows = [(5, f"{filler} " + "Zorka, ZORKB! " * 1200), (None, "zorkc zorkd")]
    docs_df = documents(spark, clean_rows + toxic_rows)
    assert all(0 < score < 1 for _, score, _ in collect_rows(model.score(docs_df)))
    assert_rows(model.drop_toxic(docs_df), add_conflicting_columns(clean_rows))
    assert_rows(model.score(documents(spark, [])), [])


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    rows = [(1, "some text"), (2, "more text")]
    scored_rows = collect_rows(
        fit_model(spark, rows, labels).score(documents(spark, rows))
    )
    assert [row[1] for row in scored_rows] == pytest.approx([score] * 2, abs=0.1)


def test_training_sample_is_capped_at_max_examples(spark):
    train_rows = list(generate_documents(100, seed=4))
    capped_model = fit_model(
        spark,
        [row[:2] for row in train_rows],
        [row[::2] for row in train_rows],
        max_examples=30,
    )
    assert capped_model.counts.sum() == 30


def test_detects_toxicity_in_language_with_few_toxic_labels(spark):
    # Synthetic second language in which each insult appears in only three training examples.
    rng = random.Random(6)
    vocabulary = random_words(rng, 300, "uvwxyz")

    def make_second_language_row(doc_id, is_toxic):
        words = (
            rng.choices(vocabulary, k=100)
            + [f"grumpf{'ab'[doc_id % 2]}"] * 4 * is_toxic
        )
        return doc_id, " ".join(words), int(is_toxic)

    train_rows = [
        *generate_documents(600, seed=1),
        *(make_second_language_row(1000 + n, n < 6) for n in range(60)),
    ]
    test_rows = [
        (2000 + doc_id, *rest) for doc_id, *rest in generate_documents(50, seed=2)
    ]
    test_rows += [make_second_language_row(3000 + n, n < 10) for n in range(50)]
    model = fit_model(
        spark, [row[:2] for row in train_rows], [row[::2] for row in train_rows]
    )
    eval_rows = train_rows[600:] + test_rows
    scored_rows = collect_rows(
        model.score(documents(spark, [row[:2] for row in eval_rows]))
    )
    flagged_ids = {doc_id for doc_id, score, _ in scored_rows if score >= THRESHOLD}
    assert flagged_ids == {doc_id for doc_id, _, is_toxic in eval_rows if is_toxic}


@pytest.mark.parametrize("postings", [5000, 10**6])
def test_indexes_all_terms_and_finds_same_neighbours_when_sharded(
    spark, monkeypatch, postings
):
    monkeypatch.setattr(sharded_index, "SHARD_POSTINGS", postings)
    rows = list(generate_documents(150, seed=7))
    model = fit_model(
        spark, [row[:2] for row in rows], [row[::2] for row in rows[:100]]
    )
    assert (len(model.index.shards) > 1) == (postings == 5000)
    vectorizer = model.vectorizer.value
    texts = [row[1] for row in rows]
    assert len(vectorizer.terms) == len(set(" ".join(texts[:100]).split()))
    terms, weights, offsets = vectorizer.vectors(pa.array(texts))
    assert weights.min() > 0
    dense = np.zeros((len(rows), len(vectorizer.idf)))
    dense[np.repeat(range(len(rows)), np.diff(offsets)), terms] = weights
    for doc_id, _, evidence in collect_rows(
        model.score(documents(spark, [row[:2] for row in rows]))
    ):
        similarities = dense[:100] @ dense[doc_id]
        top_k = np.argsort(-similarities)[:3]
        assert [neighbour["doc_id"] for neighbour in evidence] == top_k.tolist()
        assert [neighbour["similarity"] for neighbour in evidence] == pytest.approx(
            similarities[top_k]
        )


@pytest.mark.parametrize("k, above", [(1, 0), (15, 0), (15, 0.5), (5000, 0)])
def test_frequent_low_weight_terms_contribute_fully_to_scores(k, above):
    rng = np.random.default_rng(8)
    high_weights = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.03) / 8
    low_weights = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.5) / 128
    dense = np.hstack([high_weights, low_weights])
    offsets = sizes_to_offsets((dense > 0).sum(axis=1))
    vectors = SparseVectors(dense.nonzero()[1], dense[dense > 0], offsets)
    index = BlockMaxIndex(vectors, 80)
    for query_id in range(100):
        scores = dense @ dense[query_id]
        top_k = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores > above))
        ]
        actual_ids, actual_scores = index.best(*vectors.row(query_id), k, above)
        assert (
            actual_ids.tolist() == top_k.tolist()
            and actual_scores.tolist() == scores[top_k].tolist()
        )


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_search_is_exact(k):
    rng = np.random.default_rng(5)
    dense = (
        rng.integers(1, 9, (3000, 60))
        * (rng.random((3000, 60)) < 1 / np.arange(2, 62))
        / 8
    )
    offsets = sizes_to_offsets((dense > 0).sum(axis=1))
    vectors = SparseVectors(dense.nonzero()[1], dense[dense > 0], offsets)
    index = BlockMaxIndex(vectors, 60)
    for query_id in range(100):
        scores = dense @ dense[query_id]
        top_k = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        actual_ids, actual_scores = index.best(*vectors.row(query_id), k)
        assert (
            actual_ids.tolist() == top_k.tolist()
            and actual_scores.tolist() == scores[top_k].tolist()
        )


def test_scans_common_terms_only_in_unpruned_blocks(monkeypatch):
    rng = np.random.default_rng(9)
    original_ranges = arrays.ranges
    scanned_counts = []
    common_weights = np.linspace(1, 0.1, 32_000)[:, None] * rng.uniform(
        0.999, 1, (32_000, 20)
    )
    rare_weights = rng.random((32_000, 5)) < 1e-4
    dense = np.hstack([common_weights, rare_weights]).astype(np.float32)
    offsets = sizes_to_offsets((dense > 0).sum(axis=1))
    vectors = SparseVectors(dense.nonzero()[1], dense[dense > 0], offsets)
    serialized_index = BlockMaxIndex(vectors, 25).to_bytes()

    def ranges_spy(starts, sizes):
        scanned_counts.append(sizes.sum())
        return original_ranges(starts, sizes)

    monkeypatch.setattr(arrays, "ranges", ranges_spy)
    query = rng.random(25)
    actual_ids, actual_scores = BlockMaxIndex.read(io.BytesIO(serialized_index)).best(
        np.arange(25), query, 15
    )
    top_k = np.argsort(-(dense @ query))[:15]
    assert actual_ids.tolist() == top_k.tolist() and actual_scores == pytest.approx(
        dense[top_k] @ query, 1e-12
    )
    assert sum(scanned_counts) < 10_000


def generate_zipf_vectors(count, vocab_size):
    """Generate sparse vectors of up to 200 terms with Zipf-distributed term frequencies."""
    rng = np.random.default_rng(10)
    flat_indices = (vocab_size ** rng.random((count, 200))).astype(
        int
    ) + vocab_size * np.arange(count)[:, None]
    row_indices, terms = np.divmod(np.unique(flat_indices), vocab_size)
    weights = rng.random(len(terms), np.float32) / 100
    return SparseVectors(
        terms.astype(np.int32), weights, arrays.find_run_offsets(row_indices)
    )


def test_shard_build_has_bounded_memory_overhead():
    vectors = generate_zipf_vectors(10_000, 50_000)
    tracemalloc.start()
    try:
        index = BlockMaxIndex(vectors, 50_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    input_bytes = vectors.terms.nbytes + vectors.weights.nbytes
    assert peak_bytes < 2.5 * input_bytes and len(index.to_bytes()) < 1.25 * input_bytes


def test_batched_queries_are_vectorized_and_exact(tmp_path, monkeypatch):
    vectors = generate_zipf_vectors(2000, 3000)
    shards = []
    original_ranges = arrays.ranges
    calls = []
    for shard_start in 0, 1000:
        shard = BlockMaxIndex(
            vectors.rows(slice(shard_start, shard_start + 1000)), 3000
        )
        (path := tmp_path / str(shard_start)).write_bytes(shard.to_bytes())
        shards.append((shard_start, path.as_uri()))
    dense = np.zeros((2000, 3000))
    dense[arrays.offsets_to_row_indices(vectors.bounds), vectors.terms] = (
        vectors.weights
    )
    terms, weights, offsets = vectors.rows(slice(700, 1300))
    queries_with_empty = SparseVectors(
        terms, weights.astype(float), np.append(offsets, offsets[-1])
    )
    monkeypatch.setattr(
        arrays, "ranges", lambda *args: calls.append(1) or original_ranges(*args)
    )
    *results, (empty_query_ids, _) = sharded_index.ShardedIndex(shards).best(
        [queries_with_empty], 15
    )
    for scores, (actual_ids, actual_scores) in zip(
        dense[700:1300] @ dense.T, results, strict=True
    ):
        top_k = np.argsort(-scores)[:15]
        assert actual_ids.tolist() == top_k.tolist() and actual_scores == pytest.approx(
            scores[top_k], 1e-12
        )
    assert not len(empty_query_ids) and len(calls) < 1.5 * len(results) * len(shards)
