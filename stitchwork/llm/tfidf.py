"""Supervised TF-IDF vectors that upweight the terms distinguishing a rare class of texts.

Each word in the labelled examples gets a dimension. A few words can make a long text toxic while
barely affecting its cosine similarity, so each IDF is multiplied by a weight that increases
smoothly with the word's log-odds. An extra dimension holds the total word count, including
out-of-vocabulary words, so the vector's direction reflects the *density* of discriminative words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from stitchwork.llm import arrays
from stitchwork.llm.block_max import SparseVectors
from stitchwork.llm.corpus import valid_utf8_text
from stitchwork.llm.words import tokenize_alphanumeric, slice_batches

# Smooth the log-odds with this many pseudo-examples per term, following the overall label ratio.
_PRIOR_DOC_COUNT = 10
_DISCRIMINATIVE_WEIGHT = 1 / 9
_NEUTRAL_WEIGHT = 0.001
_LENGTH_WEIGHT = 0.1
_COMBINE_BATCH_WORDS = 1 << 21


def count_terms(terms: np.ndarray, texts: pa.Array) -> SparseVectors:
    """Return term frequencies per text. The last dimension is the word count, at least 1."""
    tokens = tokenize_alphanumeric(texts)
    unique_hashes, inverse = np.unique(tokens.hashes(), return_inverse=True)
    term_ids = arrays.lookup_sorted(terms, unique_hashes)[inverse]
    num_dims = len(terms) + 1
    vocab_indices = (
        arrays.offsets_to_row_indices(tokens.bounds) * num_dims + term_ids
    )[term_ids >= 0]
    flat_indices = np.concatenate(
        [vocab_indices, np.arange(len(texts)) * num_dims + len(terms)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, term_ids = np.divmod(flat_indices, num_dims)
    counts[term_ids == len(terms)] = np.maximum(tokens.counts(), 1)
    return SparseVectors(term_ids, counts, arrays.find_run_offsets(row_indices))


class Vectorizer(NamedTuple):
    """A vocabulary of sorted word hashes, with statistics per term and a final entry for length.

    :ivar holders: document frequency of each term among the examples labelled 0 and 1
    """

    terms: np.ndarray
    idf: np.ndarray
    holders: np.ndarray

    def _stress(
        self, term_ids: np.ndarray, held_out_labels: np.ndarray | None
    ) -> np.ndarray:
        doc_freqs = self.holders.take(term_ids, axis=0)
        if held_out_labels is not None:
            doc_freqs[np.arange(len(term_ids)), held_out_labels] -= 1
        class_priors = (self.holders[-1] + 0.5) / (self.holders[-1].sum() + 1)
        log_negative, log_positive = np.log1p(
            doc_freqs / (_PRIOR_DOC_COUNT * class_priors)
        ).T
        boost = (
            _NEUTRAL_WEIGHT
            + _DISCRIMINATIVE_WEIGHT * np.maximum(log_positive - log_negative, 0) ** 3
        )
        return np.where(
            term_ids == len(self.terms), _LENGTH_WEIGHT, boost * doc_freqs.any(axis=1)
        )

    def weighted(
        self, counts: SparseVectors, labels: np.ndarray | None = None
    ) -> SparseVectors:
        """Return L2-normalized vectors of sqrt(term frequency) * IDF * log-odds boost.

        :param labels: labels of the rows if they are training examples, for leave-one-out weighting
        """
        term_ids = counts.terms
        row_indices = arrays.offsets_to_row_indices(counts.bounds)
        boost = self._stress(term_ids, None if labels is None else labels[row_indices])
        weights = np.sqrt(counts.weights) * self.idf[term_ids] * boost
        norms = np.sqrt(np.bincount(row_indices, weights**2))
        return counts._replace(weights=weights / norms[row_indices])

    def vectors(self, texts: pa.Array) -> SparseVectors:
        return self.weighted(count_terms(self.terms, texts))


class BroadcastVectorizer:
    """A vectorizer broadcast as plain arrays, so deserializing it does not require this library."""

    def __init__(self, spark: SparkSession, vectorizer: Vectorizer):
        self._arrays = spark.sparkContext.broadcast(tuple(vectorizer))

    @property
    def value(self) -> Vectorizer:
        return Vectorizer(*self._arrays.value)


def _holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, over all examples and over positive ones."""

    def extract_distinct_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = tokenize_alphanumeric(batch["text"])
        terms, offsets = arrays.distinct_per_row(tokens.hashes(), tokens.bounds)
        return (
            terms,
            terms[np.repeat(np.asarray(batch["label"]) == 1, np.diff(offsets))],
        )

    batch_terms = map(extract_distinct_terms, slice_batches(batches))
    for parts in arrays.batch_by_size(
        batch_terms, lambda part: len(part[0]), _COMBINE_BATCH_WORDS
    ):
        all_terms, positive_terms = map(np.concatenate, zip(*parts))
        terms, doc_freqs = np.unique(all_terms, return_counts=True)
        positive_freqs = np.bincount(
            np.searchsorted(terms, positive_terms), minlength=len(terms)
        )
        yield pa.record_batch(
            {"term": terms.view(np.int64), "n": doc_freqs, "positives": positive_freqs}
        )


def _build_vocabulary(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``terms`` and their per-label document frequencies (``holders``)."""
    label_counts = examples_df.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    by_term = examples_df.mapInArrow(
        _holders, "term long, n long, positives long"
    ).groupBy("term")
    counts_df = by_term.agg(
        expr("int(sum(n - positives))"), expr("int(sum(positives))")
    )
    terms, *doc_freqs = map(np.asarray, counts_df.toArrow())
    order = np.argsort(terms := terms.view(np.uint64))
    return terms[order], np.vstack(
        [np.column_stack(doc_freqs)[order], label_counts], dtype=np.int32
    )


def fit_vectorizer(docs_df: DataFrame, examples_df: DataFrame) -> Vectorizer:
    """Fit the vocabulary and log-odds on examples with a 0/1 ``label``, and IDF on all documents."""
    terms, label_doc_freqs = _build_vocabulary(examples_df)

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_batches(batches):
            np.add.at(doc_freqs, count_terms(terms, batch["text"]).terms, 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = docs_df.select(valid_utf8_text()).mapInArrow(
        count_doc_freqs, "term long, n long"
    )
    term_ids, totals = partial_counts_df.groupBy("term").sum("n").toArrow()
    doc_freqs = np.zeros(len(terms) + 1)
    doc_freqs[np.asarray(term_ids)] = np.asarray(totals)
    return Vectorizer(
        terms, 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs)), label_doc_freqs
    )
