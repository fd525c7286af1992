"""Sparse suffix arrays over bytes, with a merge-scan for finding long matches.

Each window of ``length`` bytes selects one of its suffixes based only on the window's own contents
(minimizer sampling; Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017).
Identical windows select suffixes with the same ``depth``-byte prefix, called the *head*, so those
suffixes are adjacent once sorted. About 1 in 14 positions is indexed, with no false negatives.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stitchwork.llm import arrays
from stitchwork.llm.spans import Spans
from stitchwork.llm.words import sliding_uint64, to_byte_buffer, to_binary_array

PAGE_SCHEMA = "heads binary, contexts array<long>, keys array<long>, starts array<int>, counts array<short>"

# Sentinel context that represents all suffixes of a head seen in multiple contexts.
_BRANCHING = 0
_POSITION_BITS = 20
_CHUNK_BYTES = 1 << (_POSITION_BITS - 1)


class Suffixes(NamedTuple):
    """Sampled suffixes as parallel arrays.

    Suffix ``i`` was selected by ``counts[i]`` consecutive windows starting at ``starts[i]`` in
    document ``keys[i]``. ``contexts[i]`` is a 64-bit hash of the bytes those windows cover.
    """

    heads: np.ndarray
    contexts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def from_pages(cls, pages: pa.Table, depth: int) -> "Suffixes":
        heads, _ = to_byte_buffer(pages["heads"].combine_chunks())
        other_columns = (
            arrays.from_list_array(pages[name])[0] for name in cls._fields[1:]
        )
        return cls(heads.view(f"S{depth}"), *other_columns)

    def to_pages(self, offsets: np.ndarray) -> dict[str, pa.Array]:
        list_columns = {
            name: arrays.to_list_array(getattr(self, name), offsets)
            for name in self._fields[1:]
        }
        return {
            "heads": to_binary_array(
                self.heads.view(np.uint8), offsets * self.heads.itemsize
            )
        } | list_columns

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(*(column[indices] for column in self))

    def order(self) -> np.ndarray:
        """Return the indices that sort the heads. Presorted runs are merged, not sorted again."""
        return np.argsort(self.heads, kind="stable")

    def windows(self, length: int = 1) -> Spans:
        """Return the start positions of the windows that selected each suffix, as spans.

        Pass the window size as ``length`` to get the byte ranges those windows cover instead.
        """
        starts = self.starts.astype(np.int64)
        return Spans(self.keys, starts, starts + self.counts + length - 1)


def _select_minimizers(chunk: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the position of the lowest 8-byte hash in each window of ``num_candidates`` positions."""
    ranks = (
        sliding_uint64(chunk) * np.uint64(arrays.BASE)
        >> _POSITION_BITS
        << _POSITION_BITS
    )
    ranks |= np.arange(len(chunk), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width += step
    return ranks.view(np.int64) & ((1 << _POSITION_BITS) - 1)


def sample_suffixes(
    batch: pa.RecordBatch, length: int, depth: int
) -> Iterator[Suffixes]:
    """Yield the minimizer-sampled suffixes of a batch of texts, processing long texts in chunks."""
    data, text_offsets = to_byte_buffer(batch["text"])
    keys = np.asarray(batch["key"])
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1]
        range_starts = np.clip(text_offsets[:-1] - chunk_start, 0, _CHUNK_BYTES)
        range_stops = np.clip(
            text_offsets[1:] - length + 1 - chunk_start, range_starts, _CHUNK_BYTES
        )
        window_starts = arrays.ranges(range_starts, range_stops - range_starts)
        minimizers = _select_minimizers(chunk, length - depth + 1)[window_starts]
        run_offsets = arrays.find_run_offsets(minimizers)
        starts = window_starts[run_offsets[:-1]]
        counts = np.diff(run_offsets)
        row_indices = np.searchsorted(text_offsets, starts + chunk_start, "right") - 1
        heads = np.ndarray(len(chunk) - depth + 1, f"S{depth}", chunk, strides=(1,))
        contexts = arrays.hash_spans(chunk + np.uint16(1), starts, counts + length - 1)
        yield Suffixes(
            heads[minimizers[run_offsets[:-1]]],
            contexts.view(np.int64) | 1,
            keys[row_indices],
            (starts + chunk_start - text_offsets[row_indices]).astype(np.int32),
            counts.astype(np.int16),
        )


class MergeScanResult(NamedTuple):
    """Result of :func:`merge_scan`.

    :ivar kept: merged suffix array of new or updated entries, with one suffix per head
    :ivar matched: suffixes whose full context also occurs in an earlier document
    :ivar doubtful: suffixes that match only on their head, whose windows still need verification
    """

    kept: Suffixes
    matched: Suffixes
    doubtful: Suffixes


def merge_scan(suffixes: Suffixes, is_new: np.ndarray) -> MergeScanResult:
    """Merge concatenated suffix arrays and compare adjacent suffixes.

    Heads with no suffix flagged in ``is_new`` have already been compared and are skipped.
    """
    order = suffixes.order()
    offsets = arrays.find_run_offsets(suffixes.heads[order])
    sizes = np.diff(offsets)
    shared_heads = np.flatnonzero(
        (sizes > 1) & np.logical_or.reduceat(is_new[order], offsets[:-1])
    )
    members = order[arrays.ranges(offsets[shared_heads], sizes[shared_heads])]
    group_offsets = arrays.sizes_to_offsets(sizes[shared_heads])
    group_ids = arrays.offsets_to_row_indices(group_offsets)
    members = members[
        np.lexsort((suffixes.keys[members], suffixes.contexts[members], group_ids))
    ]

    keys = suffixes.keys[members]
    contexts = suffixes.contexts[members]
    min_keys = arrays.reduce_per_run(
        np.minimum, keys, arrays.find_run_offsets(group_ids, contexts)
    )
    has_context = contexts != _BRANCHING
    is_matched = has_context & (keys > min_keys)
    is_branching = np.bincount(group_ids[~is_matched], minlength=len(shared_heads)) > 1

    representatives = order[offsets[:-1]]
    representatives[shared_heads] = members[group_offsets[:-1]]
    newly_branching = np.zeros(len(representatives), bool)
    newly_branching[shared_heads] = is_branching & has_context[group_offsets[:-1]]
    keep_mask = is_new[representatives] | newly_branching
    merged = suffixes.take(representatives[keep_mask])
    merged.contexts[newly_branching[keep_mask]] = _BRANCHING
    unverified = members[has_context & ~is_matched & is_branching[group_ids]]
    return MergeScanResult(
        merged, suffixes.take(members[is_matched]), suffixes.take(unverified)
    )
