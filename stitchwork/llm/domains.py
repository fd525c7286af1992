"""Probabilistic domain classifier for text.

Multinomial naive Bayes over hashed words scores each text against each domain, normalized by the
square root of the text's length. Two shape features are added because low-quality text often has
ordinary vocabulary. A softmax regression, fitted on a 20% holdout, maps these to probabilities.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod

from stitchwork.llm import arrays
from stitchwork.llm.corpus import sample_labelled_examples
from stitchwork.llm.words import TokenizedTexts, tokenize_alphanumeric, slice_batches

MAX_DOMAINS = 64

_NUM_HASH_BUCKETS = 1 << 17
# Total pseudocount for smoothing each domain's word counts towards the overall distribution.
_SMOOTHING_WORDS = 10_000
# Weight of each domain's own naive Bayes score before calibration on the holdout set.
_INITIAL_CONFIDENCE = 0.5
_CALIBRATION_STEPS = 300
_NUM_SHAPE_FEATURES = 2


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_HASH_BUCKETS - 1)


def _shape_features(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return each text's repeated-bigram ratio and separator-byte ratio, scaled by 10."""
    counts = words.counts()
    rows = arrays.offsets_to_row_indices(words.bounds)
    has_previous = np.diff(rows, prepend=-1) == 0
    bigrams = hashes + np.roll(hashes, 1) * has_previous * np.uint64(arrays.BASE)
    repeats = counts - np.diff(arrays.distinct_per_row(bigrams, words.bounds)[1])
    word_bytes = np.bincount(rows, words.stops - words.starts, len(counts))
    separator_bytes = np.bincount(
        rows, (words.starts - np.roll(words.stops, 1)) * has_previous, len(counts)
    )
    ratios = repeats / np.maximum(counts, 1), separator_bytes / np.maximum(
        word_bytes + separator_bytes, 1
    )
    return 10 * np.column_stack(ratios)


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted domain model. The hash bucket count and ``MAX_DOMAINS`` limit its size to 32 MB."""

    domains: tuple[str, ...]
    log_odds: np.ndarray
    weights: np.ndarray

    def evidence(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's feature vector: per-domain scores, shape features and a bias term."""
        counts, hashes = words.counts(), words.hashes()
        sums = np.zeros((len(counts), len(self.domains)))
        word_log_odds = self.log_odds.take(_bucket_indices(hashes), axis=0)
        sums[counts > 0] = np.add.reduceat(word_log_odds, words.bounds[:-1][counts > 0])
        scaled = sums / np.sqrt(np.maximum(counts, 1))[:, None]
        return np.column_stack(
            [scaled, _shape_features(words, hashes), np.ones(len(counts))]
        )

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _count_words_by_domain(examples: DataFrame, num_domains: int) -> np.ndarray:
    """Return a bucket-by-domain matrix of word counts, plus a final row of example counts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_NUM_HASH_BUCKETS + 1) * num_domains, np.int64)
        for batch in slice_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            domain_ids = np.asarray(batch["domain"])
            cells = _bucket_indices(words.hashes()) * num_domains + np.repeat(
                domain_ids, words.counts()
            )
            np.add.at(counts, cells, 1)
            np.add.at(counts, _NUM_HASH_BUCKETS * num_domains + domain_ids, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    cells, sums = (
        examples.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((_NUM_HASH_BUCKETS + 1, num_domains))
    counts.flat[np.asarray(cells)] = np.asarray(sums)
    return counts


def _calibrate(model: DomainClassifier, holdout: DataFrame) -> DomainClassifier:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = arrays.matrix_to_list_array(
                model.evidence(tokenize_alphanumeric(batch["text"]))
            )
            yield pa.record_batch({"domain": batch["domain"], "evidence": features})

    scored = holdout.mapInArrow(
        extract_features, "domain long, evidence array<double>"
    ).toArrow()
    if not len(scored):
        return model
    features = arrays.from_list_array(scored["evidence"])[0].reshape(len(scored), -1)
    targets = np.eye(len(model.domains))[np.asarray(scored["domain"])]
    # Nesterov-accelerated gradient descent on the log loss, with a fixed Hessian bound (Böhning,
    # 1992) and L2 regularization towards the initial weights.
    preconditioner = np.linalg.inv(
        features.T @ features / 2 + np.eye(features.shape[1])
    )
    weights = lookahead = model.weights
    for step in range(_CALIBRATION_STEPS):
        errors = replace(model, weights=lookahead).posteriors(features) - targets
        updated = lookahead - preconditioner @ (
            features.T @ errors + lookahead - model.weights
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return replace(model, weights=weights)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 100_000,
) -> DomainClassifier:
    """Fit a classifier on up to ``max_examples`` rows sampled from ``labels``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels not in ``domains`` are ignored,
    and domains with no training examples are omitted from the classifier.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"give between 1 and {MAX_DOMAINS} domains")
    examples = sample_labelled_examples(
        docs, labels.filter(col("label").isin(*domains)), max_examples
    )
    is_holdout = pmod(F.hash("doc_id"), lit(5)) == 0

    def encode_labels(df: DataFrame, names: Sequence[str]) -> DataFrame:
        label_index = (
            array_position(lit(list(names)).cast("array<string>"), col("label")) - 1
        )
        return df.select("text", label_index.alias("domain")).filter("domain >= 0")

    counts = _count_words_by_domain(
        encode_labels(examples.filter(~is_holdout), domains), len(domains)
    )
    seen_domains = tuple(
        domain for domain, doc_count in zip(domains, counts[-1]) if doc_count
    )
    word_counts = counts[:-1, counts[-1] > 0]
    doc_counts = counts[-1, counts[-1] > 0]
    overall_probs = (word_counts.sum(axis=1, keepdims=True) + 1) / (
        word_counts.sum() + _NUM_HASH_BUCKETS
    )
    domain_probs = (word_counts + _SMOOTHING_WORDS * overall_probs) / (
        word_counts.sum(axis=0) + _SMOOTHING_WORDS
    )
    log_odds = np.ascontiguousarray(np.log(domain_probs / overall_probs), np.float32)
    feature_weights = _INITIAL_CONFIDENCE * np.eye(
        len(seen_domains) + _NUM_SHAPE_FEATURES, len(seen_domains)
    )
    weights = np.vstack([feature_weights, np.log(doc_counts)])
    model = DomainClassifier(seen_domains, log_odds, weights)
    return _calibrate(model, encode_labels(examples.filter(is_holdout), seen_domains))
