"""Detect license notices by diagonal voting, using only Spark built-in functions.

1. Hash each word trigram and join it to its occurrences in the templates.
2. Each hit votes for its *diagonal*: its position in the text minus its offset in the template.
3. Merge neighbouring diagonals, since an inserted or deleted word shifts the rest of a notice.
4. Verify each merged span by counting the template words it actually contains.

N-grams are filtered to hits before the shuffle, and each group is scoped to a single document.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stitchwork.llm.corpus import Corpus, ascii_lower
from stitchwork.sources.folders import Scratch, create_scratch_dir

TEMPLATE_COLUMNS = "label string, text string, min_coverage double"
MAX_BROADCAST_GRAMS = 500_000

_GRAM_WORDS = 3
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license and require an exact match.
NAMING_PHRASES = (
    ("mit", "under the MIT License", 1.0),
    ("apache-2", "Apache License, Version 2", 1.0),
    ("cc-by-nc", "CC BY-NC", 1.0),
)
# Standard text of common notices, each with the minimum coverage required for a match.
NOTICES = (
    ("all-rights-reserved", "All rights reserved", 0.9),
    ("agpl-3", "GNU Affero General Public License, version 3", 0.9),
    (
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
        0.8,
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", 0.9),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", 0.9),
    ("cc-by-sa", "CC BY-SA", 0.9),
    ("gpl-2", "under the GNU General Public License, version 2", 0.9),
    ("gpl-3", "under the GNU General Public License, version 3", 0.9),
    (
        "gpl",
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.8,
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.7,
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.8,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)


class LicenseScanResult(NamedTuple):
    """Output of a license scan. Word positions are zero-based.

    :ivar spans: one row per verified notice, with ``doc_id``, ``label``, the word range from
        ``start`` to ``stop`` (exclusive), and the template ``coverage``
    :ivar documents: one row per input row, with ``doc_id``, ``n_words``, sorted ``labels`` and
        ``score`` (the highest coverage, or 0). Exact-match templates also yield a match count
        (``n_exact``), start positions (``first_exact``, ``last_exact``) and ``exact_labels``
    """

    spans: DataFrame
    documents: DataFrame


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per n-gram with its ``hash``. Texts too short for an n-gram yield one row."""
    words = regexp_extract_all(ascii_lower(coalesce("text", lit(""))), lit(_WORD), 0)
    tokenized = texts.withColumn("words", words).drop("text")
    positions = sequence(lit(0), greatest(size("words") - _GRAM_WORDS, lit(0)))
    exploded = tokenized.withColumn("place", explode_outer(positions))
    return exploded.withColumn("hash", xxhash64(*_ngram_columns()))


def _ngram_columns() -> list[Column]:
    return [get("words", col("place") + offset) for offset in range(_GRAM_WORDS)]


def _build_template_ngrams(templates: DataFrame, scratch: Scratch) -> DataFrame:
    valid_templates = (
        templates.select("label", "text", "min_coverage").dropna().distinct()
    )
    ngrams = _explode_ngrams(
        valid_templates.withColumn("template", xxhash64(*valid_templates.columns))
    )
    materialized = scratch.store(
        ngrams.filter(size("words") >= _GRAM_WORDS).select(
            "hash",
            struct(
                "template", "label", "min_coverage", size("words").alias("length")
            ).alias("template"),
            col("place").alias("offset"),
            array(*_ngram_columns()).alias("wanted"),
        )
    )
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_GRAMS
        else materialized
    )


def _match_ngrams_by_diagonal(
    texts: DataFrame, template_ngrams: DataFrame
) -> DataFrame:
    """Collect the matching template ``offsets`` for each diagonal, excluding hash collisions.

    The first n-gram of each text is kept even without a hit, to preserve the text's word count.
    """
    hits = _explode_ngrams(texts).join(template_ngrams, "hash", "left")
    return (
        hits.filter("template IS NOT NULL OR place = 0")
        .groupBy(
            "key",
            size("words").cast("long").alias("n_words"),
            "template",
            expr("bigint(place - offset) AS diagonal"),
        )
        .agg(
            collect_list(
                when(array(*_ngram_columns()) == col("wanted"), col("offset"))
            ).alias("offsets")
        )
    )


def _verify_spans(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge each diagonal with those up to ``max_drift`` words after it, then filter by coverage.

    Among spans whose diagonals are within ``max_drift`` of each other, keep the highest coverage.
    """
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    merge_window = diagonal_window.rangeBetween(0, max_drift)
    offsets = flatten(collect_list("offsets").over(merge_window))
    merged = votes.filter(size("offsets") > 0).withColumns(
        {
            "merged": offsets,
            "start": F.min(col("diagonal") + array_min("offsets")).over(merge_window),
            "stop": F.max(col("diagonal") + array_max("offsets") + _GRAM_WORDS).over(
                merge_window
            ),
        }
    )
    covered_offsets = flatten(
        transform("merged", lambda offset: sequence(offset, offset + _GRAM_WORDS - 1))
    )
    length = col("template.length")
    min_coverage = col("template.min_coverage")
    scored = merged.withColumn(
        "coverage", size(array_distinct(covered_offsets)) / length
    )
    rank_key = struct("coverage", "diagonal")
    is_best = rank_key == F.max(rank_key).over(
        diagonal_window.rangeBetween(-max_drift, max_drift)
    )
    is_full_match = size("offsets") == length - _GRAM_WORDS + 1
    requires_exact = min_coverage >= 1
    is_verified = when(requires_exact, is_full_match).otherwise(
        is_best & (col("coverage") >= min_coverage)
    )
    return (
        scored.withColumn("verified", is_verified)
        .filter("verified")
        .select(
            "key",
            "template.label",
            when(requires_exact, col("diagonal"))
            .otherwise(col("start"))
            .alias("start"),
            when(requires_exact, col("diagonal") + length)
            .otherwise(col("stop"))
            .alias("stop"),
            "coverage",
            requires_exact.alias("exact"),
        )
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, max_drift: int = 4
) -> LicenseScanResult:
    """Scan each document for ``templates``, a DataFrame with the ``TEMPLATE_COLUMNS`` schema.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A notice
    must contain at least ``min_coverage`` of its template's words, and its alignment may shift by
    up to ``max_drift`` words. A ``min_coverage`` of 1 requires an exact, contiguous match.

    Templates with a null field or fewer than three words are ignored. Null texts are treated as
    empty, duplicate rows get identical results, and other columns are ignored.
    """
    corpus = Corpus(docs)
    with create_scratch_dir(corpus.spark, "templates") as scratch:
        votes = _match_ngrams_by_diagonal(
            corpus.texts, _build_template_ngrams(templates, scratch)
        )
        votes = create_scratch_dir(corpus.spark, "license-votes").store(votes)
    spans = _verify_spans(votes, max_drift)

    def when_exact(col_name: str) -> Column:
        return when(col("exact"), col(col_name))

    findings = votes.select("key", "n_words").unionByName(
        spans, allowMissingColumns=True
    )
    summary = findings.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        array_sort(collect_set("label")).alias("labels"),
        coalesce(F.max("coverage"), lit(0.0)).alias("score"),
        count(when_exact("start")).alias("n_exact"),
        F.min(when_exact("start")).alias("first_exact"),
        F.max(when_exact("start")).alias("last_exact"),
        array_sort(collect_set(when_exact("label"))).alias("exact_labels"),
    )
    return LicenseScanResult(
        corpus.ids.join(spans, "key").drop("key", "exact"),
        corpus.report(summary).drop("key", "text"),
    )
