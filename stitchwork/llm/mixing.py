"""Resample a corpus to match a target token distribution over domains.

Each document is soft-assigned to every domain by its posterior ``p``. With ``t`` tokens and a
sampling rate ``r``, it contributes an expected ``r * t * p`` tokens to each. The rates are fitted
by accelerated projected gradient descent (FISTA; Beck and Teboulle, 2009), minimizing

    sum over domains of (expected tokens - target tokens)^2 / available tokens,  0 <= r <= max_rate.

Dividing each document's update by its token count makes a step size of one always stable. An
update then reduces to one scalar per domain, and a document's rate can be recomputed from its
posterior and the update history. Each iteration is therefore a single aggregation over the
posteriors, and rates are never materialized or joined.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    explode,
    floor,
    get,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from stitchwork.llm import arrays
from stitchwork.llm.corpus import unique_column_name, valid_utf8_text
from stitchwork.llm.domains import DomainClassifier
from stitchwork.llm.words import tokenize_alphanumeric, slice_batches
from stitchwork.sources.folders import create_scratch_dir

_RATE_SCHEMA = (
    StructType()
    .add("n_tokens", "long")
    .add("posteriors", ArrayType(DoubleType()))
    .add("rate", "double")
)


@dataclass(frozen=True)
class _RateOptimizer:
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all steps and return the rates and the lookahead point for the next step."""
        rates = lookahead = np.full(
            len(posteriors), min(self.first_rate, self.max_rate), float
        )
        for i, step in enumerate(self.steps):
            projected = np.clip(lookahead + posteriors @ step, 0, self.max_rate)
            rates, lookahead = projected, projected + i / (i + 3) * (projected - rates)
        return rates, lookahead


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain.

    ``expected`` differs from ``targets`` where no rates within the bounds gave a closer fit.
    """

    classifier: DomainClassifier
    descent: _RateOptimizer
    available: Mapping[str, float]
    targets: Mapping[str, float]
    expected: Mapping[str, float]

    def _drawn(self, seed: int) -> dict[str, Column]:
        scored = _compute_rates(self.classifier, self.descent)
        domain_names = lit(list(self.targets)).cast("array<string>")
        posteriors = scored["posteriors"]
        uniform_draw = (
            shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 11) / 2.0**53
        )
        return {
            "n_tokens": scored["n_tokens"],
            "domain": get(
                domain_names, array_position(posteriors, array_max(posteriors)) - 1
            ),
            "posteriors": map_from_arrays(domain_names, posteriors),
            "rate": scored["rate"],
            "copies": floor(scored["rate"] + uniform_draw).cast("int"),
        }

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Compute the sampling rate of each row.

        Returns ``doc_id``, ``n_tokens``, the most likely ``domain``, all ``posteriors``, ``rate``
        and ``copies``, which is the rate after hash-based stochastic rounding.

        Null or empty text has no tokens and gives the classifier no evidence. Identical rows get
        identical results. Other input columns are ignored.
        """
        columns = self._drawn(seed)
        return docs.select(
            "doc_id", *(column.alias(name) for name, column in columns.items())
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row ``copies`` times, as computed by :meth:`rates`.

        Adds ``domain``, ``rate`` and a 1-based ``copy`` number. Underscores are appended to any
        new column name that collides with an existing one.
        """
        columns = self._drawn(seed)
        domain_col, rate_col, copy_col = (
            unique_column_name(docs, name) for name in ("domain", "rate", "copy")
        )
        new_columns = {
            domain_col: columns["domain"],
            rate_col: columns["rate"],
            copy_col: columns["copies"],
        }
        scored_df = docs.withColumns(new_columns)
        copy_numbers = when(col(copy_col) > 0, sequence(lit(1), col(copy_col)))
        return scored_df.withColumn(copy_col, explode(copy_numbers))


def _compute_rates(classifier: DomainClassifier, optimizer: _RateOptimizer) -> Column:
    def score_texts(text: pa.Array) -> pa.Array:
        token_counts, evidence = [], []
        for batch in slice_batches([pa.record_batch({"text": text})]):
            words = tokenize_alphanumeric(batch["text"])
            token_counts.append(words.counts())
            evidence.append(classifier.evidence(words))
        posteriors = classifier.posteriors(np.concatenate(evidence))
        rates, _ = optimizer.rates(posteriors)
        columns = [
            np.concatenate(token_counts),
            arrays.matrix_to_list_array(posteriors),
            rates,
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors", "rate"])

    return arrow_udf(score_texts, _RATE_SCHEMA)(valid_utf8_text())


def _expected_domain_tokens(
    posteriors_df: DataFrame, optimizer: _RateOptimizer, num_domains: int
) -> np.ndarray:
    """Return the expected tokens per domain at the current rates and at the lookahead point."""
    column_names = [f"total_{i}" for i in range(2 * num_domains)]

    def sum_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = arrays.from_list_array(batch["posteriors"])[0].reshape(
                -1, num_domains
            )
            tokens = np.array(optimizer.rates(posteriors)) * np.asarray(
                batch["n_tokens"]
            )
            totals = tokens @ posteriors
            yield pa.record_batch(list(totals.reshape(-1, 1)), column_names)

    partial_sums_df = posteriors_df.mapInArrow(
        sum_tokens, ", ".join(f"{name} double" for name in column_names)
    )
    return np.reshape(
        [total or 0.0 for total in partial_sums_df.groupBy().sum().first()],
        (2, num_domains),
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 10.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit a sampling rate for every document. Tokens are counted as words.

    :param weights: relative target weights, normalized over the classifier's domains. If none of
        those domains has a positive weight, all documents get the same rate.
    :param size: token count of the sample, as a multiple of the corpus token count
    :param max_rate: maximum sampling rate, which caps how often a document is repeated
    :param tolerance: allowed deviation from each domain's target, as a fraction of the sample size
    """
    if size <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("the size must be positive, and no weight may be negative")
    domains = classifier.domains
    optimizer = _RateOptimizer(size, max_rate)
    if not domains:
        return Mixture(classifier, optimizer, {}, {}, {})
    shares = np.array([weights.get(domain, 0.0) for domain in domains])
    with create_scratch_dir(docs.sparkSession, "posteriors") as scratch:
        scored_df = docs.select(_compute_rates(classifier, optimizer).alias("rated"))
        posteriors_df = scratch.store(
            scored_df.select("rated.n_tokens", "rated.posteriors")
        )
        expected, lookahead = _expected_domain_tokens(
            posteriors_df, optimizer, len(domains)
        )
        available = expected / min(size, max_rate)
        targets = size * (
            available.sum() * shares / shares.sum() if shares.any() else available
        )
        abs_tolerance, max_change = tolerance * targets.sum(), np.inf
        for _ in range(max_steps):
            if (
                np.abs(expected - targets).max() <= abs_tolerance
                or max_change <= abs_tolerance / 100
            ):
                break
            step = (targets - lookahead) / np.maximum(available, 1)
            optimizer, prev_expected = (
                replace(optimizer, steps=(*optimizer.steps, step)),
                expected,
            )
            expected, lookahead = _expected_domain_tokens(
                posteriors_df, optimizer, len(domains)
            )
            max_change = np.abs(expected - prev_expected).max()
    tokens_by_domain = (
        dict(zip(domains, tokens.tolist())) for tokens in (available, targets, expected)
    )
    return Mixture(classifier, optimizer, *tokens_by_domain)
