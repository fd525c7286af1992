import random

import numpy as np
import pyarrow as pa
import pytest

from stitchwork.llm.spans import unpack_spans
from stitchwork.llm.suffix_arrays import Suffixes, merge_scan, sample_suffixes
from stitchwork.llm.suffix_dedup import SuffixIndex, find_repeated_bytes
from tests.helpers import assert_rows, make_df
from tests.llm import brute_force
from tests.llm.corpora import CORPORA, documents, random_words


def assert_matches_brute_force(spark, rows, length=50, **options):
    masks = brute_force.mark_repeated_bytes(rows, length)
    expected = [
        (
            row[0],
            len(masks[row]),
            brute_force.runs(masks[row]),
            bytes(brute_force.drop_marked((row[1] or "").encode(), masks[row])),
        )
        for row in rows
    ]
    assert_rows(
        find_repeated_bytes(documents(spark, rows), length, **options), expected
    )


def generate_two_letter_rows(count):
    """Generate texts of "a" and "b" to get many match lengths and branching suffix prefixes."""
    rng = random.Random(5)
    return [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 200)))) for n in range(count)
    ]


@pytest.mark.parametrize("corpus", CORPORA)
def test_removed_bytes_match_brute_force(spark, corpus):
    assert_matches_brute_force(spark, CORPORA[corpus](), batches=3)


def test_extends_partial_matches_to_full_length(spark):
    assert_matches_brute_force(
        spark, generate_two_letter_rows(120), length=16, depth=12, batches=1
    )


def test_levels_merge_in_powers_of_two_regardless_of_key_order(spark, folder):
    rows = generate_two_letter_rows(100)
    shuffled_rows = random.Random(6).sample(rows, len(rows))
    level_sizes = []
    for batch_id in range(5):
        index = SuffixIndex(folder / "index", capacity=1_000_000, length=16, depth=13)
        index.add(make_df(spark, shuffled_rows[batch_id::5], "key long, text string"))
        level_sizes.append(sorted(index.levels().values()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]

    texts_df = make_df(spark, rows, "key long, text string")
    repeats_df = index.repeats(texts_df)
    masks = brute_force.mark_repeated_bytes(rows, 16)
    expected = [
        (row[0], brute_force.runs(masks[row])) for row in rows if any(masks[row])
    ]
    assert_rows(repeats_df.select("key", unpack_spans(repeats_df["spans"])), expected)

    plan = index.scan(texts_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, "only the new batch may be shuffled"
    assert not [
        table for table in spark.catalog.listTables() if "suffixes" in table.name
    ]


def test_merge_scan_returns_sorted_array_with_one_suffix_per_prefix():
    rng = random.Random(7)
    shared_passage = " ".join(random_words(rng, 40))
    texts = [
        " ".join([*random_words(rng, 3), shared_passage, *random_words(rng, 3)])
        for _ in range(300)
    ]
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    suffixes = Suffixes.joined(list(sample_suffixes(batch, 50, 24)))
    prefixes = merge_scan(
        suffixes, np.ones(len(suffixes.keys), bool)
    ).kept.heads.tolist()
    assert prefixes == sorted(set(suffixes.heads.tolist()))
    assert (
        sum(prefix in shared_passage.encode() for prefix in prefixes)
        < len(shared_passage) / 4
    )
