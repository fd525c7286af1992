"""Scores texts for toxicity with a k-nearest-neighbours classifier over labelled examples.

Neighbours are found by exact cosine similarity of TF-IDF vectors, using a block-max index. Each
neighbour's vote is weighted by its inverse squared distance. Platt scaling, fitted on the examples'
leave-one-out votes, converts the vote to a probability.

Each text is searched against all sampled examples, using every term it shares with them. Tasks
read the index from shared storage one shard at a time, so scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, size, xxhash64
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from stitchwork.llm import arrays
from stitchwork.llm.block_max import SparseVectors
from stitchwork.llm.corpus import sample_labelled_examples, valid_utf8_text
from stitchwork.llm.sharded_index import ShardedIndex, build_index
from stitchwork.llm.tfidf import BroadcastVectorizer, fit_vectorizer, count_terms
from stitchwork.llm.words import slice_batches
from stitchwork.sources.folders import create_scratch_dir

THRESHOLD = 0.7

# Added to each distance so that a single exact match does not dominate the vote.
_SMOOTHING = 0.05
_NUM_EVIDENCE_NEIGHBOURS = 3
_TERMS_PER_SLICE = 1 << 16
_NEIGHBOUR_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("similarity", "double")
    .add("toxic", "double")
)
_SCORE_SCHEMA = (
    StructType().add("score", "double").add("evidence", ArrayType(_NEIGHBOUR_SCHEMA))
)


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN model. Identical vectors share an entry with their lowest id, count and toxic count."""

    vectorizer: BroadcastVectorizer
    index: ShardedIndex
    keys: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(
        self, similarities: np.ndarray, counts: np.ndarray, toxic_counts: np.ndarray
    ) -> float:
        """Return the distance-weighted toxic fraction of the nearest examples in these entries."""
        vote_counts = np.diff(
            np.minimum(arrays.sizes_to_offsets(counts), self.neighbours)
        )
        weights = vote_counts / (1 + _SMOOTHING - similarities) ** 2
        return (
            weights @ (toxic_counts / np.maximum(counts, 1)) / weights.sum()
            if vote_counts.any()
            else 0.0
        )

    def judge(self, entries: np.ndarray, similarities: np.ndarray) -> dict:
        counts = self.counts[entries]
        toxic_counts = self.toxic[entries]
        logit = (
            self.slope * self.vote(similarities, counts, toxic_counts) + self.intercept
        )
        evidence = zip(
            self.ids[entries[:_NUM_EVIDENCE_NEIGHBOURS]],
            np.minimum(similarities, 1),
            toxic_counts / counts,
        )
        return {"score": _sigmoid(logit), "evidence": list(evidence)}

    def _scored(self) -> Column:
        def score(text: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": text})])
            vectors = [
                self.vectorizer.value.vectors(batch["text"]) for batch in batches
            ]
            nearest = self.index.best(vectors, self.neighbours)
            return pa.array(
                [self.judge(*hits) for hits in nearest], to_arrow_type(_SCORE_SCHEMA)
            )

        return arrow_udf(score, _SCORE_SCHEMA)(valid_utf8_text())

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``evidence``: its nearest
        examples, each with its similarity and the toxic fraction of examples with that vector.

        Scores depend only on the text. Null or empty text scores like out-of-vocabulary text.
        """
        scored_df = docs_df.select("doc_id", self._scored().alias("scored"))
        return scored_df.select("doc_id", "scored.*")

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs_df.where(self._scored()["score"] < threshold)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logits))


def _build_index_entries(
    examples_df: DataFrame, vectorizer: BroadcastVectorizer
) -> DataFrame:
    """Deduplicate examples by term counts, giving each entry a ``key`` and its top-weighted term."""

    def vectorize_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = count_terms(vectorizer.value.terms, batch["text"])
            terms, weights, offsets = vectorizer.value.weighted(counts)
            top_indices = [
                start + weights[start:stop].argmax()
                for start, stop in pairwise(offsets)
            ]
            columns = {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "terms": arrays.to_list_array(terms.astype(np.int32), offsets),
                "counts": arrays.to_list_array(
                    counts.weights.astype(np.int32), offsets
                ),
                "heaviest": terms[top_indices],
                "weight": weights[top_indices],
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, label int, terms array<int>, counts array<int>, heaviest long, weight double"
    deduplicated_df = (
        examples_df.mapInArrow(vectorize_examples, schema)
        .groupBy("terms", "counts")
        .agg(
            *[F.min(name).alias(name) for name in ("doc_id", "heaviest", "weight")],
            count("*").alias("n"),
            F.sum("label").alias("toxic"),
        )
    )
    return deduplicated_df.withColumns(
        {"key": xxhash64("terms", "counts"), "size": size("terms")}
    )


def _to_count_vectors(entries: pa.RecordBatch) -> SparseVectors:
    terms, offsets = arrays.from_list_array(entries["terms"])
    return SparseVectors(terms, arrays.from_list_array(entries["counts"])[0], offsets)


def _slice_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = arrays.sizes_to_offsets(np.asarray(entries["size"]))[:-1]
    for start, stop in pairwise(arrays.find_run_offsets(starts // _TERMS_PER_SLICE)):
        yield entries.slice(start, stop - start)


def _build_uncalibrated_model(
    entries: DataFrame, vectorizer: BroadcastVectorizer, neighbours: int
) -> ToxicityModel:
    """Build a model without Platt scaling, with entries clustered by their top-weighted term."""

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_slice_entries, batches)):
            _, weights, offsets = vectorizer.value.weighted(_to_count_vectors(batch))
            weights = arrays.to_list_array(weights.astype(np.float32), offsets)
            yield batch.select(["key", "terms"]).append_column("weights", weights)

    sort_keys = [(name, "descending") for name in ("heaviest", "weight")]
    sort_keys += [(name, "ascending") for name in ("doc_id", "key")]
    sorted_entries = entries.drop("terms", "counts").toArrow().sort_by(sort_keys)
    keys, sizes, *metadata = (
        np.asarray(sorted_entries[n]) for n in ("key", "size", "doc_id", "n", "toxic")
    )
    vectors_df = entries.mapInArrow(
        compute_weights, "key long, terms array<int>, weights array<float>"
    )
    index = build_index(vectors_df, len(vectorizer.value.idf), keys, sizes)
    return ToxicityModel(vectorizer, index, keys, *metadata, neighbours)


def _leave_one_out_votes(
    entries: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leave-one-out votes and the number of non-toxic and toxic examples with each.

    An example's own label is also excluded from its term weights, as it would be for unseen text.
    """

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [
                model.vectorizer.value.weighted(
                    _to_count_vectors(chunk), np.asarray(chunk["label"])
                )
                for chunk in _slice_entries(batch)
            ]
            nearest = model.index.best(vectors, model.neighbours + 1)
            votes = []
            keys = np.asarray(batch["key"])
            labels = np.asarray(batch["label"])
            for key, label, (indices, similarities) in zip(keys, labels, nearest):
                is_self = model.keys[indices] == key
                counts = model.counts[indices] - is_self
                toxic_counts = model.toxic[indices] - label * is_self
                votes.append(model.vote(similarities, counts, toxic_counts))
            votes = pa.array(votes, pa.float64())
            yield batch.select(["key", "label", "n"]).append_column("vote", votes)

    label_counts_expr = "posexplode(array(n - toxic, toxic)) AS (label, n)"
    examples_df = entries.selectExpr(
        "key", "size", "terms", "counts", label_counts_expr
    ).where("n > 0")
    votes_df = examples_df.mapInArrow(
        compute_votes, "key long, label int, n long, vote double"
    )
    sorted_votes = votes_df.toArrow().sort_by(
        [("key", "ascending"), ("label", "ascending")]
    )
    _, labels, counts, votes = map(np.asarray, sorted_votes)
    return np.array([votes, votes]), np.array([counts * (1 - labels), counts * labels])


def _fit_platt_scaling(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit slope and intercept by Newton's method. In both arrays, row 0 is non-toxic, row 1 toxic."""
    num_non_toxic, num_toxic = counts.sum(axis=1)
    targets = np.repeat(
        [1 / (num_non_toxic + 2), (num_toxic + 1) / (num_toxic + 2)], votes.shape[1]
    )
    features, counts = (
        np.column_stack([votes.ravel(), np.ones(votes.size)]),
        counts.ravel(),
    )

    def log_loss(params: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ params)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (probs - targets)))
        params = min(
            (params - step * step_size for step_size in (1, 0.3, 0.1, 0.01, 0)),
            key=log_loss,
        )
    return params


def fit_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` rows sampled from ``labels`` (``doc_id``, ``toxic``).

    Labels that are null or neither 0 nor 1 are ignored, and a document with conflicting labels is
    treated as toxic. Document frequencies are computed over all of ``docs_df``. If there are no
    examples, every score is 0.
    """
    labels_df = labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
    examples_df = sample_labelled_examples(
        docs_df, labels_df.where("label IN (0, 1)"), max_examples
    )
    vectorizer = BroadcastVectorizer(
        docs_df.sparkSession, fit_vectorizer(docs_df, examples_df)
    )
    with create_scratch_dir(docs_df.sparkSession, "examples") as scratch:
        entries_df = scratch.store(_build_index_entries(examples_df, vectorizer))
        model = _build_uncalibrated_model(entries_df, vectorizer, neighbours)
        if not len(model.ids):
            return model
        slope, intercept = _fit_platt_scaling(*_leave_one_out_votes(entries_df, model))
    return replace(model, slope=slope, intercept=intercept)
