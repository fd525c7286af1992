import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stitchwork.llm import arrays
from stitchwork.llm.occurrences import Occurrences, RepeatPolicy, _partition_by_shard
from stitchwork.llm.spans import Spans
from stitchwork.llm.words import tokenize_whitespace
from tests.llm import brute_force
from tests.llm.corpora import split_on_whitespace

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\0", " ", "\n", "\x0b", "\x1c", "a" * 8, "b" * 63]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join))
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_on_whitespace(text)]
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merging_spans_returns_maximal_runs(spans):
    mask = np.zeros((3, 40), bool)
    for row, start, size in spans:
        mask[row, start : start + size] = True
    rows, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = Spans(rows, starts, starts + sizes).united(3).to_pylist()
    expected_runs = map(brute_force.runs, mask)
    assert merged == [
        [run["start"] << 32 | run["stop"] for run in row_runs]
        for row_runs in expected_runs
    ]


def test_hot_fingerprint_does_not_skew_shards():
    fingerprints = arrays.mix64(np.arange(90_000, dtype=np.uint64))
    fingerprints[::3] = 7
    positions = np.arange(len(fingerprints))
    occurrences = Occurrences.of_windows(
        fingerprints, positions[::30], positions[::30], positions, 1
    )
    for policy in RepeatPolicy:
        shard_sizes = np.diff(
            arrays.from_list_array(
                _partition_by_shard(occurrences, policy, 20)["keys"]
            )[1]
        )
        assert shard_sizes.max() < 1.2 * shard_sizes.mean()
