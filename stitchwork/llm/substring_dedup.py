"""Deduplicate repeated passages using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
by the same small offset to both fall in the cover (Burkhardt and Kärkkäinen, "Fast lightweight
suffix array construction and checking", CPM 2003). Two identical windows therefore contain an
identical, aligned *anchor*: a shorter word n-gram that starts at a cover position in both documents.

1. Hash anchors at cover positions only, and compare them across the corpus.
2. Expand each repeated anchor to the full windows that contain it, and compare those.
3. Remove every window that also occurs earlier.

Text without repeats only incurs the cost of its anchors, and no step enumerates pairs of
occurrences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.types import StructType

from stitchwork.llm import arrays
from stitchwork.llm.corpus import Corpus
from stitchwork.llm.occurrences import (
    Occurrences,
    RepeatPolicy,
    count_covered_positions,
    find_repeated_spans,
)
from stitchwork.llm.spans import Spans, remove_spans, unpack_spans
from stitchwork.llm.words import slice_batches, tokenize_whitespace, to_byte_buffer
from stitchwork.sources.folders import create_scratch_dir

_BYTES_PER_WORD = 5
_REMOVAL_SCHEMA = (
    StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")
)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every value modulo the period.

    The default is a perfect difference set.
    """

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        in_cover = np.zeros(self.period, bool)
        in_cover[np.array(self.residues) % self.period] = True
        return in_cover[positions % self.period]


def _find_repeated_word_spans(
    corpus: Corpus, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return the word spans to remove, for each document that has any."""
    anchor_length = window - cover.period + 1
    if anchor_length < 1:
        raise ValueError(
            "the window must be at least as long as the period of the cover"
        )

    def extract_anchors(batch: pa.RecordBatch) -> Occurrences:
        words = tokenize_whitespace(batch["text"])
        counts = np.where(
            words.counts() >= window, words.counts() - anchor_length + 1, 0
        )
        positions = arrays.ranges(words.bounds[:-1], counts)
        positions = positions[
            cover.holds(positions - np.repeat(words.bounds[:-1], counts))
        ]
        keys = np.asarray(batch["key"])
        return Occurrences.of_windows(
            words.hashes(), words.bounds, keys, positions, anchor_length
        )

    def extract_windows(batch: pa.RecordBatch) -> Occurrences:
        words = tokenize_whitespace(batch["text"])
        candidates = Spans.of(batch["spans"])
        stops = np.minimum(
            candidates.stops, words.counts()[candidates.owners] - window + 1
        )
        positions = arrays.ranges(
            words.bounds[candidates.owners] + candidates.starts,
            stops - candidates.starts,
        )
        keys = np.asarray(batch["key"])
        return Occurrences.of_windows(
            words.hashes(), words.bounds, keys, positions, window
        )

    estimated_anchors = (
        corpus.size / _BYTES_PER_WORD * len(cover.residues) / cover.period
    )
    with create_scratch_dir(corpus.spark, "anchors") as scratch:
        candidates_df = scratch.store(
            find_repeated_spans(
                corpus.texts,
                extract_anchors,
                RepeatPolicy.ALL,
                (1 - cover.period, 1),
                estimated_anchors,
            )
        )
        duplicate_spans_df = find_repeated_spans(
            corpus.texts_of(candidates_df),
            extract_windows,
            RepeatPolicy.AFTER_FIRST,
            (0, window),
            count_covered_positions(candidates_df),
        )
        return create_scratch_dir(corpus.spark, "passages").store(duplicate_spans_df)


def _remove_words_from_slice(batch: pa.RecordBatch) -> pa.StructArray:
    words = tokenize_whitespace(batch["text"])
    spans = Spans.of(batch["spans"])
    data, offsets = to_byte_buffer(batch["text"])
    byte_starts = np.append(words.starts, len(data))
    first_word = words.bounds[spans.owners]
    byte_stops = np.minimum(
        byte_starts[first_word + spans.stops], offsets[spans.owners + 1]
    )
    deduped_text = remove_spans(
        data,
        offsets,
        Spans(spans.owners, byte_starts[first_word + spans.starts], byte_stops),
    )
    columns = [deduped_text.view(pa.string()), words.counts(), spans.totals(len(batch))]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_word_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": text, "spans": spans})
    return pa.concat_arrays(
        [_remove_words_from_slice(chunk) for chunk in slice_batches([batch])]
    )


def find_repeated_passages(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Find the passages in each row that duplicate earlier text.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word positions, and
    the remaining ``text``.

    Words are split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive
    words that also occur earlier, in a previous document or in the same one. Windows are matched
    against the original input. Each word is removed along with its trailing whitespace; all other
    text is unchanged.

    Null text is treated as empty. Null and duplicate IDs are ordered as described in
    :class:`Corpus`. Other input columns are ignored.
    """
    corpus = Corpus(docs)
    report_df = corpus.report(_find_repeated_word_spans(corpus, window, cover))
    deduped_df = report_df.withColumn(
        "cut", arrow_udf(_remove_word_spans, _REMOVAL_SCHEMA)("text", "spans")
    )
    removed_spans = unpack_spans(col("spans")).alias("removed")
    return deduped_df.select(
        "doc_id", "cut.n_words", "cut.n_removed", removed_spans, "cut.text"
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, preserving all columns.

    Rows that have all their words removed are dropped. Rows with nothing to remove are unchanged,
    including rows with no words.
    """

    def deduplicate_text(text: Column, spans: Column) -> Column:
        result = arrow_udf(_remove_word_spans, _REMOVAL_SCHEMA)(text, spans)
        return when(result["n_removed"] < result["n_words"], result["text"])

    corpus = Corpus(docs)
    return corpus.rewrite(
        _find_repeated_word_spans(corpus, window, cover), deduplicate_text
    )
