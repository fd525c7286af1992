import pytest

from stitchwork.llm import license_scan
from stitchwork.llm.license_scan import (
    NAMING_PHRASES,
    NOTICES,
    TEMPLATE_COLUMNS,
    scan_licenses,
)
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import group_by_first_column, documents

PHRASES = {
    "mit": "under the mit license".split(),
    "apache-2": "apache license version 2".split(),
    "cc-by-nc": "cc by nc".split(),
}
TEXTS = [
    "Released under the MIT License.",
    "CC BY-NC",
    "cc by nc cc_by_nc, Apache License,\nVersion 2.0; under the mit license",
    "under the mit the mit license",
    "under the mit licenses, apache license version 20",
    "cc by ncé, cc by nc, under the MİT license",
    "la " * 9,
    "word " * 100_000 + "cc by nc",
    "cc by",
    "!!!",
    "",
    None,
]


def scan(spark, rows, templates=(*NAMING_PHRASES, *NOTICES)):
    return scan_licenses(
        documents(spark, rows), make_df(spark, templates, TEMPLATE_COLUMNS)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_finds_all_exact_phrase_matches(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_GRAMS", broadcast_limit)
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (0, TEXTS[1]), (None, TEXTS[2])]
    invalid_templates = [
        ("short", "cc by", 1.0),
        (None, "word word word", 1.0),
        ("blank", None, 1.0),
    ]
    templates = [
        *NAMING_PHRASES,
        *NAMING_PHRASES,
        ("echo", "la la la la", 1.0),
        *invalid_templates,
    ]
    expected = []
    for doc_id, text in rows:
        word_count, matches = brute_force.find_phrase_positions(
            text, PHRASES | {"echo": ["la"] * 4}
        )
        labels = sorted(dict(matches))
        starts = [start for _, start in matches]
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                word_count,
                labels,
                float(bool(matches)),
                len(matches),
                *start_bounds,
                labels,
            )
        )
    assert_rows(scan(spark, rows, templates).documents, expected)


def test_matches_edited_notice_as_one_span_and_ignores_scattered_words(spark):
    words = dict(row[:2] for row in NOTICES)["bsd"].split()
    edited_words = [*words[:7], "and", "other", *words[7:13], *words[14:]]
    scattered_words = [
        *words[:7],
        *["filler"] * 30,
        *words[7:14],
        *["filler"] * 30,
        *words[14:],
    ]
    texts = [
        " ".join(["Two", "words", *edited_words, "end"]),
        " ".join(scattered_words),
        "This work is licensed under the GNU General Public License, version 3.",
        "All rights reserved. And once more, much later: all rights reserved",
    ]
    spans = group_by_first_column(
        sorted(collect_rows(scan(spark, list(enumerate(texts))).spans))
    )
    assert spans == {
        0: [("bsd", 2, 2 + len(edited_words), (len(words) - 1) / len(words))],
        2: [("gpl-3", 4, 12, 1.0)],
        3: [("all-rights-reserved", 0, 3, 1.0), ("all-rights-reserved", 8, 11, 1.0)],
    }


def test_empty_tables(spark):
    assert_rows(scan(spark, []).documents, [])
    assert_rows(
        scan(spark, [(1, "cc by nc")], []).documents,
        [(1, 3, [], 0.0, 0, None, None, [])],
    )
