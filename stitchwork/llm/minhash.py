"""b-bit MinHash over word shingles (Li and König, "b-Bit minwise hashing", WWW 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stitchwork.llm import arrays
from stitchwork.llm.words import tokenize_whitespace

SKETCH_SCHEMA = "key long, n_shingles long, digest binary, buckets array<long>, signature array<long>"

_PREFILTER_MISS_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no LSH band with probability 1.3e-7,
    and is rejected by the prefilter with probability below 1e-7. Both false negative rates drop
    sharply above the threshold.

    :param percent: minimum Jaccard similarity of the two shingle sets, as a percentage
    :param bits: number of low bits of each MinHash value stored in the signature
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    bits: int = 2

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their row offsets.

        Only ASCII letters are lowercased. A text shorter than one shingle is treated as a single
        shingle.
        """
        words = tokenize_whitespace(pc.ascii_lower(texts))
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        starts = arrays.ranges(words.bounds[:-1], counts)
        shingles = arrays.hash_spans(words.hashes(), starts, np.repeat(widths, counts))
        return arrays.distinct_per_row(shingles, arrays.sizes_to_offsets(counts))

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute a ``SKETCH_SCHEMA`` row for each text with at least one word."""
        shingles, offsets = self.sets(batch["text"])
        keys, offsets = np.asarray(batch["key"])[np.diff(offsets) > 0], np.unique(
            offsets
        )
        seeds = arrays.mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.empty((len(keys), self.minima), np.uint64)
        for column, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[:, column] = np.minimum.reduceat(
                values * multiplier, offsets[:-1]
            )
        # Rehash so that the low bits of different MinHash values collide only by chance.
        min_hashes = arrays.mix64(min_hashes + seeds)
        buckets = min_hashes.reshape(-1, self.band_rows).sum(axis=1)
        words_per_plane = math.ceil(self.minima / 64)
        bit_planes = np.zeros((len(keys), self.bits, 64 * words_per_plane), np.uint8)
        for bit in range(self.bits):
            bit_planes[:, bit, : self.minima] = min_hashes >> bit & 1
        signatures = (
            np.packbits(bit_planes)
            .view(np.int64)
            .reshape(-1, self.bits * words_per_plane)
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop].data)
            for start, stop in pairwise(offsets)
        ]
        row_offsets = np.arange(len(keys) + 1)
        return pa.record_batch(
            {
                "key": keys,
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "buckets": arrays.to_list_array(buckets, row_offsets * self.bands),
                "signature": arrays.matrix_to_list_array(signatures),
            }
        )

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 0.5**self.bits
        return (num_matches / self.minima - collision_prob) / (1 - collision_prob)

    def estimates(self, signatures: pa.Array) -> np.ndarray:
        """Estimate pairwise Jaccard similarities, corrected for random b-bit collisions."""
        bit_planes = arrays.from_list_array(signatures)[0].view(np.uint64)
        num_mismatches = np.zeros((len(signatures),) * 2, np.int32)
        for word in np.ascontiguousarray(
            bit_planes.reshape(len(signatures), self.bits, -1).T
        ):
            mismatch_bits = np.bitwise_or.reduce(word[:, :, None] ^ word[:, None, :])
            num_mismatches += np.bitwise_count(mismatch_bits)
        return self._corrected(self.minima - num_mismatches)

    def least_estimate(self) -> float:
        """Return the prefilter cutoff for estimated similarity.

        A pair at the threshold falls below it with probability at most ``_PREFILTER_MISS_RATE``.
        """
        similarity, n = self.percent / 100, self.minima
        p = similarity + (1 - similarity) * 0.5**self.bits
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return self._corrected(
            next(k for k, prob in enumerate(cdf) if prob > _PREFILTER_MISS_RATE)
        )
