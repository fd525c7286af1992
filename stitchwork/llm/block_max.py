"""An inverted index for exact top-k inner product search over sparse vectors.

Entries are split into blocks, and each term stores its maximum weight per block (Ding and Suel,
"Faster top-k document retrieval using block-max indexes", SIGIR 2011). These maxima give an upper
bound on the scores in a block, so a search evaluates blocks in descending order of that bound and
stops once no remaining block can change the result.

Frequent, low-weight ("faint") terms account for most postings but contribute little to any score.
They are stored in a forward index, bounded jointly by their L2 norm (Cauchy-Schwarz), and scored
only for candidate entries.

Other terms with a high document frequency ("common") are stored in a dense term-by-block table. A
single matrix product bounds them all, and a search reads their postings only in the blocks it
evaluates. A rare term seldom has two postings in a block, so its postings serve as its maxima.

Block evaluation is vectorised across queries. Building and searching both work in chunks, so they
need little memory beyond the index itself.
"""

import io
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

from stitchwork.llm import arrays

_BLOCK_ENTRIES = 32
_FIRST_WAVE_BLOCKS = 8
# A term is low-weight if its squared mean weight is below this value times its document frequency
# in excess of _RARE_DOC_FREQ. This affects search speed, not results.
_LOW_WEIGHT_SQUARED = 1e-8
_RARE_DOC_FREQ = 16
# A term is common if its document frequency exceeds the block count divided by this value. This
# also affects only speed.
_COMMON_TERM_DIVISOR = 8
# Allows for rounding error in upper bounds, so that no true result is pruned.
_BOUND_TOLERANCE = 1e-9
# Block maxima are quantised, rounding up, to this many steps of the term's maximum weight.
_QUANTIZATION_STEPS = 65_000
_CHUNK_CELLS = 1 << 16
_GROUP_CELLS = 1 << 18


class SparseVectors(NamedTuple):
    """Sparse rows in CSR format, with ascending term ids and non-negative weights."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        cells = slice(self.bounds[index], self.bounds[index + 1])
        return self.terms[cells], self.weights[cells]

    def rows(self, span: slice) -> "SparseVectors":
        bounds = self.bounds[span.start : span.stop + 1]
        cells = slice(bounds[0], bounds[-1])
        return SparseVectors(self.terms[cells], self.weights[cells], bounds - bounds[0])

    def renumbered(self, term_map: np.ndarray) -> "SparseVectors":
        """Remap term ids through ``term_map``, dropping terms that map to -1."""
        terms = term_map.take(self.terms)
        mapped = np.flatnonzero(terms >= 0)
        return SparseVectors(
            terms[mapped], self.weights[mapped], np.searchsorted(mapped, self.bounds)
        )


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def _index_selected_terms(term_mask: np.ndarray) -> np.ndarray:
    """Return each term's index among the selected terms, or -1 if it is not selected."""
    return _downcast_ints(np.cumsum(term_mask, dtype=np.int32) * term_mask - 1)


def _iter_chunks(vectors: SparseVectors) -> Iterator[tuple[slice, SparseVectors]]:
    for span in arrays.slice_by_size(np.diff(vectors.bounds), _CHUNK_CELLS):
        yield span, vectors.rows(span)


def _build_postings(
    entries: SparseVectors, term_mask: np.ndarray, doc_freqs: np.ndarray
) -> SparseVectors:
    """Build posting lists for the selected terms, as one row of entry ids and weights per term."""
    bounds = _downcast_ints(arrays.sizes_to_offsets(doc_freqs * term_mask))
    entry_ids = np.empty(bounds[-1], np.min_scalar_type(len(entries.bounds)))
    weights = np.empty(bounds[-1], entries.weights.dtype)
    write_offsets = bounds[:-1].copy()
    for span, chunk in _iter_chunks(entries):
        cells = np.flatnonzero(term_mask[chunk.terms])
        terms, cells = np.divmod(
            np.sort((chunk.terms[cells].astype(int) << 32) + cells), 1 << 32
        )
        run_offsets = arrays.find_run_offsets(terms)
        terms = terms[run_offsets[:-1]]
        sizes = np.diff(run_offsets)
        positions = arrays.ranges(write_offsets[terms], sizes)
        entry_ids[positions] = (
            span.start + arrays.offsets_to_row_indices(chunk.bounds)[cells]
        )
        weights[positions] = chunk.weights[cells]
        write_offsets[terms] += sizes
    return SparseVectors(entry_ids, weights, bounds)


def _sum_by_cell(
    cells: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Scatter-add ``values`` into a matrix at the row-major flat indices in ``cells``."""
    return np.bincount(cells, values, shape[0] * shape[1]).reshape(shape)


def _kth_highest_score(
    rows: np.ndarray, scores: np.ndarray, k: int, num_rows: int
) -> np.ndarray:
    """Return the ``k``-th highest score per row, or 0 for rows with fewer than ``k`` scores."""
    order = np.argsort(-scores)
    order = order[np.argsort(_downcast_ints(rows)[order], kind="stable")]
    sizes = np.bincount(rows, minlength=num_rows)
    kth_scores = np.zeros(num_rows)
    kth_scores[sizes >= k] = scores[order[(sizes.cumsum() - sizes)[sizes >= k] + k - 1]]
    return kth_scores


class _FaintTerms(NamedTuple):
    """A forward index of the low-weight terms, with one row per entry.

    :ivar numbers: each term's index among the ``width`` selected terms, or -1
    :ivar lengths: each entry's L2 norm over the selected terms, with one row per block
    """

    width: np.ndarray
    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls, entries: SparseVectors, term_mask: np.ndarray, nnz: int
    ) -> "_FaintTerms":
        term_map = _index_selected_terms(term_mask)
        num_rows = len(entries.bounds) - 1
        offset = 0
        num_rows += -num_rows % _BLOCK_ENTRIES
        terms = np.empty(nnz, term_map.dtype)
        weights = np.empty(nnz, entries.weights.dtype)
        sizes = np.zeros(num_rows, int)
        norms = np.zeros(num_rows)
        for span, chunk in _iter_chunks(entries):
            selected = chunk.renumbered(term_map)
            positions = slice(offset, offset := offset + len(selected.terms))
            terms[positions], weights[positions] = selected.terms, selected.weights
            sizes[span], norms[span] = np.diff(selected.bounds), cls.lengths_of(
                selected
            )
        norms = norms.reshape(-1, _BLOCK_ENTRIES) * (1 + _BOUND_TOLERANCE)
        return cls(
            term_mask.sum(),
            term_map,
            terms,
            weights,
            arrays.sizes_to_offsets(sizes),
            norms,
        )

    @staticmethod
    def lengths_of(vectors: SparseVectors) -> np.ndarray:
        rows = arrays.offsets_to_row_indices(vectors.bounds)
        squares = np.square(vectors.weights, dtype=float)
        return np.sqrt(np.bincount(rows, squares, len(vectors.bounds) - 1))

    def products(self, query: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Return each given entry's inner product with a dense query over the selected terms."""
        sizes = self.bounds[entry_ids + 1] - self.bounds[entry_ids]
        cells = arrays.ranges(self.bounds[entry_ids], sizes)
        contributions = query.take(self.terms.take(cells))
        scores = np.zeros(len(entry_ids))
        contributions *= self.weights.take(cells)
        scores[sizes > 0] = np.add.reduceat(
            contributions, (sizes.cumsum() - sizes)[sizes > 0]
        )
        return scores


class _CommonTerms(NamedTuple):
    """Posting lists of the common terms, plus tables with a row per term and a column per block.

    :ivar rows: each term's row index, or -1
    :ivar firsts: the start offset of each row's postings in ``slots`` and ``impacts``
    :ivar before: the number of postings before each block, with the row total in a final column
    :ivar maxima: the maximum weight in each block, as a multiple of the row's value in ``steps``
    """

    rows: np.ndarray
    firsts: np.ndarray
    slots: np.ndarray
    impacts: np.ndarray
    before: np.ndarray
    maxima: np.ndarray
    steps: np.ndarray

    @classmethod
    def build(
        cls, postings: SparseVectors, term_mask: np.ndarray, num_blocks: int
    ) -> "_CommonTerms":
        sizes = np.diff(postings.bounds)[term_mask]
        postings = postings._replace(bounds=arrays.sizes_to_offsets(sizes))
        block_offsets = np.zeros(
            (len(sizes), num_blocks + 1), np.min_scalar_type(sizes.max(initial=0))
        )
        maxima = np.zeros((len(sizes), num_blocks), np.uint16)
        term_starts = postings.bounds[:-1]
        max_weights = np.maximum.reduceat(postings.weights, term_starts).astype(float)
        steps = np.maximum(max_weights / _QUANTIZATION_STEPS, np.finfo(float).tiny)
        for span, chunk in _iter_chunks(postings):
            rows = span.start + arrays.offsets_to_row_indices(chunk.bounds)
            columns = chunk.terms // _BLOCK_ENTRIES
            run_offsets = arrays.find_run_offsets(rows, columns)
            rows = rows[run_offsets[:-1]]
            columns = columns[run_offsets[:-1]]
            max_weights = np.maximum.reduceat(chunk.weights, run_offsets[:-1])
            maxima[rows, columns] = np.ceil(max_weights / steps[rows])
            block_offsets[rows, columns + 1] = np.diff(run_offsets)
            block_offsets[span] = block_offsets[span].cumsum(
                axis=1, dtype=block_offsets.dtype
            )
        slots = _downcast_ints(postings.terms % _BLOCK_ENTRIES)
        return cls(
            _index_selected_terms(term_mask),
            term_starts,
            slots,
            postings.weights,
            block_offsets,
            maxima,
            steps,
        )

    def ceilings(self, queries: SparseVectors) -> np.ndarray:
        """Return an upper bound on these terms' score for each query and block, rounded up."""
        sizes = np.diff(queries.bounds)
        float32_info = np.finfo(np.float32)
        factors = queries.weights * self.steps[queries.terms] + float32_info.tiny
        factors = (factors * (1 + (sizes + 2) * float32_info.eps).repeat(sizes)).astype(
            np.float32
        )
        upper_bounds = np.empty((len(sizes), self.maxima.shape[1]), np.float32)
        for row, (start, stop) in enumerate(pairwise(queries.bounds.tolist())):
            maxima = self.maxima.take(queries.terms[start:stop], axis=0)
            upper_bounds[row] = factors[start:stop] @ maxima.astype(np.float32)
        return upper_bounds

    def sums(
        self, queries: SparseVectors, query_ids: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Return these terms' contribution to each entry's score, per (query, block) pair."""
        term_counts = np.diff(queries.bounds)[query_ids]
        scores = np.empty((len(query_ids), _BLOCK_ENTRIES))
        row_offsets = queries.terms.astype(int) * self.before.shape[1]
        term_starts = self.firsts[queries.terms]
        for span in arrays.slice_by_size(term_counts, _CHUNK_CELLS):
            query_cells = arrays.ranges(
                queries.bounds[query_ids[span]], term_counts[span]
            )
            table_cells = row_offsets.take(query_cells) + block_ids[span].repeat(
                term_counts[span]
            )
            starts = self.before.take(table_cells)
            sizes = self.before.ravel()[1:].take(table_cells) - starts
            non_empty = np.flatnonzero(sizes > 0)
            query_cells = query_cells[non_empty]
            sizes = sizes[non_empty].astype(int)
            positions = np.arange(0, scores[span].size, _BLOCK_ENTRIES).repeat(
                term_counts[span]
            )[non_empty]
            postings = arrays.ranges(
                term_starts[query_cells] + starts[non_empty], sizes
            )
            contributions = queries.weights[query_cells].repeat(
                sizes
            ) * self.impacts.take(postings)
            positions = positions.repeat(sizes) + self.slots.take(postings)
            scores[span] = _sum_by_cell(positions, contributions, scores[span].shape)
        return scores


class BlockMaxIndex:
    """A block-max inverted index. Searches are fastest when similar entries are adjacent."""

    def __init__(self, entries: SparseVectors, terms: int):
        doc_freqs = np.zeros(terms, np.int32)
        weight_sums = np.zeros(terms, np.float32)
        for _, chunk in _iter_chunks(entries):
            np.add.at(doc_freqs, chunk.terms, np.int32(1))
            np.add.at(weight_sums, chunk.terms, chunk.weights.astype(np.float32))
        is_low_weight = doc_freqs > _RARE_DOC_FREQ
        mean_weights = weight_sums[is_low_weight] / doc_freqs[is_low_weight]
        is_low_weight[np.flatnonzero(is_low_weight)] = (
            mean_weights**2
            < _LOW_WEIGHT_SQUARED * (doc_freqs[is_low_weight] - _RARE_DOC_FREQ)
        )
        self._faint = _FaintTerms.build(
            entries, is_low_weight, doc_freqs[is_low_weight].sum()
        )
        self._faint_maxima = self._faint.lengths.max(axis=1)
        num_blocks = len(self._faint_maxima)
        is_common = ~is_low_weight & (
            doc_freqs > max(num_blocks // _COMMON_TERM_DIVISOR, 1)
        )
        self._common = _CommonTerms.build(
            _build_postings(entries, is_common, doc_freqs), is_common, num_blocks
        )
        self._rare = _build_postings(entries, ~is_low_weight & ~is_common, doc_freqs)

    @classmethod
    def read(cls, file: BinaryIO) -> "BlockMaxIndex":
        """Load an index serialised by :meth:`write`."""
        index = cls.__new__(cls)
        index._faint, index._common, index._rare = (
            tuple_type(*(np.lib.format.read_array(file) for _ in tuple_type._fields))
            for tuple_type in (_FaintTerms, _CommonTerms, SparseVectors)
        )
        index._faint_maxima = index._faint.lengths.max(axis=1)
        return index

    def write(self, file: BinaryIO) -> None:
        for array in *self._faint, *self._common, *self._rare:
            np.lib.format.write_array(file, np.asarray(array))

    def to_bytes(self) -> bytes:
        self.write(buffer := io.BytesIO())
        return buffer.getvalue()

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, threshold: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` entries that score above ``threshold``. Ties
        are broken by lowest entry id."""
        query = SparseVectors(terms, weights, np.array([0, len(terms)]))
        empty_result = 0, np.empty(0, int), np.empty(0)
        return next(self.search(query, k, np.array([threshold], float)), empty_result)[
            1:
        ]

    def search(
        self, queries: SparseVectors, k: int, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index and :meth:`best` result. Empty results may be omitted."""
        posting_counts = self._rare.bounds[1:].take(
            queries.terms
        ) - self._rare.bounds.take(queries.terms)
        costs = np.diff(arrays.sizes_to_offsets(posting_counts)[queries.bounds]) + len(
            self._faint_maxima
        )
        dense_query = np.zeros(self._faint.width)
        for span in arrays.slice_by_size(
            costs + _FIRST_WAVE_BLOCKS * _BLOCK_ENTRIES, _GROUP_CELLS
        ):
            batch = queries.rows(span)
            batch_thresholds = thresholds[span]
            low_weight = batch.renumbered(self._faint.numbers)
            candidates = self._hopeful(
                batch, self._faint.lengths_of(low_weight), k, batch_thresholds
            )
            for row in np.flatnonzero(np.diff(candidates.bounds)).tolist():
                (entry_ids, scores), (terms, weights) = candidates.row(
                    row
                ), low_weight.row(row)
                dense_query[terms] = weights
                scores = scores + self._faint.products(dense_query, entry_ids)
                dense_query[terms] = 0
                top_k = np.lexsort((entry_ids, -scores))[:k]
                top_k = top_k[scores[top_k] > batch_thresholds[row]]
                yield span.start + row, entry_ids[top_k], scores[top_k]

    def _hopeful(
        self,
        queries: SparseVectors,
        query_norms: np.ndarray,
        k: int,
        thresholds: np.ndarray,
    ) -> SparseVectors:
        """Return each query's top-k candidates, scored without the low-weight terms.

        :param query_norms: each query's L2 norm over the low-weight terms
        """
        num_queries = len(query_norms)
        num_blocks = len(self._faint_maxima)
        term_starts = self._rare.bounds.take(queries.terms)
        sizes = (self._rare.bounds[1:].take(queries.terms) - term_starts).astype(int)
        postings = arrays.ranges(term_starts, sizes)
        rare_entry_ids = self._rare.terms.take(postings)
        contributions = queries.weights.repeat(sizes) * self._rare.weights.take(
            postings
        )
        # Each cell is the flat index of a (query, block) pair.
        cells = (arrays.offsets_to_row_indices(queries.bounds) * num_blocks).repeat(
            sizes
        ) + rare_entry_ids // _BLOCK_ENTRIES
        common_queries = queries.renumbered(self._common.rows)
        upper_bounds = np.outer(
            query_norms, self._faint_maxima
        ) + self._common.ceilings(common_queries)
        upper_bounds += _sum_by_cell(cells, contributions, upper_bounds.shape)
        upper_bounds *= 1 + _BOUND_TOLERANCE
        pending = upper_bounds > thresholds[:, None]
        block_limit = _FIRST_WAVE_BLOCKS
        rows = np.empty(0, int)
        entry_ids = np.empty(0, int)
        scores = np.empty(0)
        cell_offsets = np.empty(upper_bounds.size, int)
        while pending.any():
            selected = pending.copy()
            if len(over_limit := np.flatnonzero(pending.sum(axis=1) > block_limit)):
                priorities = upper_bounds[over_limit] * pending[over_limit]
                selected[over_limit] = (
                    priorities
                    >= np.partition(priorities, -block_limit)[:, [-block_limit]]
                )
            selected_cells = np.flatnonzero(selected)[: _GROUP_CELLS // _BLOCK_ENTRIES]
            selected.ravel()[selected_cells[-1] + 1 :] = False
            query_ids, block_ids = np.divmod(selected_cells, num_blocks)
            block_scores = self._common.sums(common_queries, query_ids, block_ids)
            cell_offsets[selected_cells] = (
                np.arange(len(selected_cells)) * _BLOCK_ENTRIES
            )
            active_postings = np.flatnonzero(selected.take(cells))
            slots = (
                cell_offsets[cells[active_postings]]
                + rare_entry_ids[active_postings] % _BLOCK_ENTRIES
            )
            block_scores += _sum_by_cell(
                slots, contributions[active_postings], block_scores.shape
            )
            max_scores = (
                block_scores
                + query_norms[query_ids, None] * self._faint.lengths[block_ids]
            )
            pairs, slots = np.divmod(
                np.flatnonzero(max_scores >= thresholds[query_ids, None]),
                _BLOCK_ENTRIES,
            )
            rows = np.append(rows, query_ids[pairs])
            scores = np.append(scores, block_scores[pairs, slots])
            entry_ids = np.append(entry_ids, block_ids[pairs] * _BLOCK_ENTRIES + slots)
            above_threshold = np.flatnonzero(scores > thresholds[rows])
            thresholds = np.maximum(
                thresholds,
                _kth_highest_score(
                    rows[above_threshold], scores[above_threshold], k, num_queries
                ),
            )
            max_scores = scores + query_norms[rows] * self._faint.lengths.take(
                entry_ids
            )
            unpruned = np.flatnonzero(max_scores >= thresholds[rows])
            rows = rows[unpruned]
            entry_ids = entry_ids[unpruned]
            scores = scores[unpruned]
            pending = pending & ~selected & (upper_bounds >= thresholds[:, None])
            block_limit = min(block_limit * 4, num_blocks)
        order = np.argsort(rows, kind="stable")
        bounds = arrays.sizes_to_offsets(np.bincount(rows, minlength=num_queries))
        return SparseVectors(entry_ids[order], scores[order], bounds)
