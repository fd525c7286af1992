"""Brute-force reference implementations of the corpus operators."""

import re
from itertools import combinations, groupby

from tests.llm.corpora import ascii_lower, sort_distinct_documents, split_on_whitespace


def runs(marks):
    """Return the maximal runs of true values as dicts with start and exclusive stop offsets."""
    spans, offset = [], 0
    for is_marked, group in groupby(marks):
        run_length = len(list(group))
        if is_marked:
            spans.append({"start": offset, "stop": offset + run_length})
        offset += run_length
    return spans


def mark_repeated_words(rows, window=20):
    """Map each document to a boolean mask of the words that deduplication removes."""
    seen, masks = set(), {}
    for row in sort_distinct_documents(rows):
        words = split_on_whitespace(row[1])
        masks[row] = [False] * len(words)
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                masks[row][start : start + window] = [True] * window
            seen.add(passage)
    return masks


def mark_repeated_bytes(rows, length=50):
    """Map each document to a boolean mask of the bytes that deduplication removes."""
    seen, masks = set(), {}
    for row in sort_distinct_documents(rows):
        data = (row[1] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        masks[row] = [False] * len(data)
        for start, substring in enumerate(substrings):
            if substring in seen:
                masks[row][start : start + length] = [True] * length
        seen.update(substrings)
    return masks


def drop_marked(items, marks):
    return [item for item, is_marked in zip(items, marks) if not is_marked]


def build_shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def group_near_duplicates(rows, width, threshold_percent=80):
    """Map each document to its shingle count and the first document in its near-duplicate group."""
    sorted_docs = sort_distinct_documents(rows)
    shingle_sets, groups = [
        build_shingles(text, width) for _, text in sorted_docs
    ], list(range(len(sorted_docs)))
    for a, b in combinations(range(len(sorted_docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            if low != high:
                groups = [low if group == high else group for group in groups]
    return {
        row: (len(shingles), sorted_docs[group])
        for row, shingles, group in zip(sorted_docs, shingle_sets, groups)
    }


def find_phrase_positions(text, phrases):
    """Return the text's word count and the label and word offset of each phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    return len(words), [
        (label, start)
        for label, phrase in phrases.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
