"""Vectorized tokenization and hashing of text columns, without a Python object per token."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stitchwork.llm.arrays import sizes_to_offsets, mix64, find_run_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

# Process texts in slices small enough for their arrays to fit in the CPU cache.
_SLICE_BYTES = 256 << 10
_LONG_WORD_BYTES = 64
_NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``_SLICE_BYTES`` of ``text``. A long text is not split."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        for start, stop in pairwise(
            find_run_offsets(sizes_to_offsets(sizes + 1)[:-1] // _SLICE_BYTES)
        ):
            yield batch.slice(start, stop - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight-byte window at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedTexts(NamedTuple):
    """Token ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` starts at token ``bounds[t]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        chunks = sliding_uint64(self.data)
        sizes = self.stops - self.starts
        hashes = mix64(sizes.astype(np.uint64))
        hashes = mix64(
            hashes ^ (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.stops[i]]
            )
        return hashes


def _tokenize(texts: pa.Array, token_byte_table: bytes) -> TokenizedTexts:
    data, offsets = to_byte_buffer(texts)
    in_token = np.frombuffer(data.tobytes().translate(token_byte_table), bool)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[:-1] & in_token[1:]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    stops = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    return TokenizedTexts(data, starts, stops, np.searchsorted(starts, offsets))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalizing the tokens."""
    return _tokenize(texts, _NON_WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens. The texts must be valid UTF-8."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return _tokenize(pc.utf8_lower(cleaned), _ALPHANUMERIC_TABLE)
