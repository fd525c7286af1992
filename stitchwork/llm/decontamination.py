"""Detect documents that overlap a benchmark item, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores the 0 positions
(Ma, Tromp and Li, "PatternHunter", 2002). The mask set is lossless: for any placement of the
allowed substitutions in a window, at least one mask avoids them all.

The corpus is scanned once against a size-capped Bloom filter of the benchmark's seeds. Only
candidates that pass are joined with the seeds and verified word by word around each hit. A very
large benchmark raises the filter's false positive rate but does not affect the results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    expr,
    inline,
    struct,
    xxhash64,
)

from stitchwork.llm import arrays
from stitchwork.llm.corpus import Corpus, valid_utf8_text
from stitchwork.llm.words import tokenize_alphanumeric, slice_batches
from stitchwork.sources.folders import create_scratch_dir

_SEEDED_SCHEMA = "key long, words array<long>, seeds array<long>, places array<long>"
_OVERLAP_SCHEMA = "key long, item long, start long, stop long, matched_words long"
_MAX_BLOOM_CELLS = 1 << 22
# Each seed sets one bit per shift in a single 64-bit cell, indexed by its 6-bit field at that shift.
_BLOOM_SHIFTS = (58, 52, 46, 40, 34, 28)


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching settings: an overlap is ``window`` aligned words, up to ``substitutions`` differing.

    Items shorter than the window must match exactly and in full. Items under ``least_words`` words
    are ignored because they could match by chance. Masks that could miss an overlap are rejected.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2
    least_words: int = 8

    def __post_init__(self):
        placements = [
            {shift + offset for offset in self._steps(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask fits between substitutions at {mismatches}")
        if min(map(len, self.masks)) > self.least_words:
            raise ValueError("no mask fits the shortest item")

    @staticmethod
    def _steps(mask: str) -> list[int]:
        return [offset for offset, bit in enumerate(mask) if bit == "1"]

    def of_texts(
        self, batch: pa.RecordBatch, bloom_filter: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Compute the word hashes and seeds of each text, dropping texts with no seeds.

        If ``bloom_filter`` is given, only seeds that pass it are kept.
        """
        words = tokenize_alphanumeric(batch["text"])
        hashes, seeds, positions = words.hashes(), [], []
        remaining_words = np.repeat(words.bounds[1:], words.counts()) - np.arange(
            len(hashes)
        )
        for mask in self.masks:
            factors = (
                arrays.mix64(
                    np.arange(len(mask), dtype=np.uint64) + (int(mask, 2) << 8)
                )
                | 1
            )
            count = max(len(hashes) - len(mask) + 1, 0)
            mask_seeds = arrays.mix64(
                sum(hashes[i : i + count] * factors[i] for i in self._steps(mask))
            )
            indices = (
                np.arange(count)
                if bloom_filter is None
                else _probe_bloom_filter(mask_seeds, bloom_filter)
            )
            positions.append(indices[remaining_words[indices] >= len(mask)])
            seeds.append(mask_seeds[positions[-1]])
        seeds = np.concatenate(seeds)
        positions = np.concatenate(positions)
        order = np.argsort(positions)
        bounds = np.searchsorted(positions[order], words.bounds)
        relative_positions = (
            positions[order] - words.bounds[arrays.offsets_to_row_indices(bounds)]
        )
        columns = {
            "key": batch["key"],
            "words": arrays.to_list_array(hashes, words.bounds),
            "seeds": arrays.to_list_array(seeds[order], bounds),
            "places": arrays.to_list_array(relative_positions, bounds),
        }
        return pa.record_batch(columns).filter(np.diff(bounds) > 0)

    def overlap(self, text: np.ndarray, item: np.ndarray, shift: int) -> np.ndarray:
        """Return text positions of matching words in overlaps, aligning the item at ``shift``."""
        start = max(shift, 0)
        stop = min(shift + len(item), len(text))
        window = max(min(self.window, len(item)), self.least_words)
        if stop - start < window:
            return np.empty(0, int)
        is_match = text[start:stop] == item[start - shift : stop - shift]
        min_matches = window - self.substitutions * (window == self.window)
        kernel = np.ones(window, int)
        in_overlap = (
            np.convolve(np.convolve(is_match, kernel, "valid") >= min_matches, kernel)
            > 0
        )
        return start + np.flatnonzero(is_match & in_overlap)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    cells = bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(cells >> (seeds >> _BLOOM_SHIFTS[0]) & 1)
    for shift in _BLOOM_SHIFTS[1:]:
        indices = indices[cells[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    cells = np.zeros(min(4 << seeds.count().bit_length(), _MAX_BLOOM_CELLS), np.int64)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_SHIFTS
    )
    by_cell = seeds.groupBy(col("seed").bitwiseAND(len(cells) - 1))
    indices, values = by_cell.agg(bit_or(expr(bitmask_expr))).toArrow().columns
    cells[np.asarray(indices)] = np.asarray(values)
    return cells.view(np.uint64)


def _explode_seeds(seeded: DataFrame, key: str, position_col: str) -> DataFrame:
    return seeded.select("key", inline(arrays_zip("seeds", "places"))).toDF(
        key, "seed", position_col
    )


def _find_overlaps(
    corpus: Corpus, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the alignment with the most matched words for each overlapping document and item."""

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = np.zeros((len(batch), 3), np.int64)
            for row, fields in enumerate(
                zip(batch["words"], batch["item_words"], batch["shifts"])
            ):
                text, item, shifts = (np.asarray(field.values) for field in fields)
                best = max(
                    (seeds.overlap(text, item, shift) for shift in np.sort(shifts)),
                    key=len,
                )
                if len(best):
                    results[row] = best[0], best[-1] + 1, len(best)
            names = ["key", "item", "start", "stop", "matched_words"]
            yield pa.record_batch([batch["key"], batch["item"], *results.T], names)

    keyed_items = benchmark.select(
        xxhash64("item_id", "text").alias("key"), "item_id", valid_utf8_text()
    )
    keyed_items = keyed_items.distinct()
    with create_scratch_dir(corpus.spark, "seeds") as scratch:
        items = scratch.store(
            keyed_items.mapInArrow(
                lambda batches: map(seeds.of_texts, slice_batches(batches)),
                _SEEDED_SCHEMA,
            )
        )
        item_seeds = _explode_seeds(items, "item", "item_place")
        bloom_filter = corpus.spark.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        )
        candidates = scratch.store(
            corpus.texts.select("key", valid_utf8_text()).mapInArrow(
                lambda batches: (
                    seeds.of_texts(batch, bloom_filter.value)
                    for batch in slice_batches(batches)
                ),
                _SEEDED_SCHEMA,
            )
        )
        hits = _explode_seeds(candidates, "key", "place").join(item_seeds, "seed")
        pairs = hits.groupBy("key", "item").agg(
            expr("collect_set(place - item_place) AS shifts")
        )
        pairs = pairs.join(
            items.selectExpr("key AS item", "words AS item_words"), "item"
        )
        verified = pairs.join(candidates.select("key", "words"), "key").mapInArrow(
            verify_candidates, _OVERLAP_SCHEMA
        )
        item_ids = keyed_items.selectExpr("key AS item", "item_id")
        overlaps = (
            verified.filter("matched_words > 0").join(item_ids, "item").drop("item")
        )
        return create_scratch_dir(corpus.spark, "overlaps").store(overlaps)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Report benchmark contamination for each input row.

    Returns ``doc_id``, a ``contaminated`` flag, the number of overlapping items (``n_items``), and
    the largest overlap's ``matched_words``, ``item_id``, and ``start`` and ``stop`` word offsets.

    The benchmark must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    Null and empty texts never match, duplicate items count once, duplicate rows get identical
    results, and other columns are ignored.
    """
    corpus = Corpus(docs)
    largest_overlap = F.max(struct("matched_words", "item_id", "start", "stop")).alias(
        "largest"
    )
    by_document = _find_overlaps(corpus, benchmark, seeds).groupBy("key")
    return corpus.report(
        by_document.agg(F.count("*").alias("n"), largest_overlap)
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "largest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    corpus = Corpus(docs)
    return corpus.without(_find_overlaps(corpus, benchmark, seeds))
