import random

import numpy as np
import pyarrow as pa
import pytest

from stitchwork.llm import near_dedup
from stitchwork.llm.minhash import MinHash
from stitchwork.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CORPORA,
    documents,
    apply_random_edits,
    random_words,
    add_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, width):
    groups = brute_force.group_near_duplicates(rows, width)
    expected = [
        (row[0], groups[row][0], groups[row][1][0], groups[row][1] == row)
        for row in rows
    ]
    assert_rows(find_near_duplicates(documents(spark, rows), MinHash(width)), expected)


@pytest.mark.parametrize("corpus", CORPORA)
def test_groups_match_brute_force(spark, corpus):
    assert_matches_brute_force(spark, CORPORA[corpus](), width=2)


def test_finds_near_duplicates_in_dense_clusters_chains_and_at_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_DOCUMENTS", 16)
    rng = random.Random(8)
    base_words = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    cluster = [
        apply_random_edits(rng, base_words, rng.randint(1, 12)) for _ in range(200)
    ]
    cluster_variants = [apply_random_edits(rng, words, 5) for words in cluster[:60]]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    unique_words = [[f"{letter}{n}" for n in range(101)] for letter in "pq"]
    boundary_cases = [
        unique_words[0],
        unique_words[0][:81],
        unique_words[1],
        unique_words[1][:80],
    ]
    texts = [
        " ".join(words) for words in cluster + cluster_variants + chain + boundary_cases
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), width=2)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(9)
    words = random_words(rng, 200)
    retained_rows = [
        (1, " ".join(words)),
        (3, " ".join(apply_random_edits(rng, words, 30))),
        (4, None),
        (5, ""),
    ]
    duplicate_rows = [
        (2, " ".join(apply_random_edits(rng, words, 2))),
        (None, retained_rows[0][1].replace("a", "A")),
    ]
    docs_df = documents(spark, retained_rows + duplicate_rows + retained_rows[:1])
    assert_rows(drop_near_duplicates(docs_df), add_conflicting_columns(retained_rows))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, shift + 90))
        for pair in range(100)
        for shift in (0, 10)
    ]
    sketches = minhash.sketch(
        pa.record_batch({"key": range(len(texts)), "text": texts})
    )
    estimates = minhash.estimates(sketches["signature"])
    related = np.diagonal(estimates, 1)[::2]
    unrelated = np.diagonal(estimates, 2)
    assert related.mean() == pytest.approx(0.8, abs=0.015)
    assert unrelated.mean() == pytest.approx(0, abs=0.015)
    assert related.min() > minhash.least_estimate() > unrelated.max()
