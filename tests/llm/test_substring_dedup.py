import random

import pytest

from stitchwork.llm.substring_dedup import (
    DifferenceCover,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CORPORA,
    documents,
    random_words,
    split_on_whitespace,
    add_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, window=20, **options):
    masks = brute_force.mark_repeated_words(rows, window)
    expected = [
        (
            row[0],
            len(masks[row]),
            sum(masks[row]),
            brute_force.runs(masks[row]),
            brute_force.drop_marked(split_on_whitespace(row[1]), masks[row]),
        )
        for row in rows
    ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, rows), window, **options)
    )
    assert_rows([(*row[:4], split_on_whitespace(row[4])) for row in actual], expected)


@pytest.mark.parametrize("corpus", CORPORA)
def test_removed_passages_match_brute_force(spark, corpus):
    assert_matches_brute_force(spark, CORPORA[corpus]())


@pytest.mark.parametrize(
    "window, cover", [(20, DifferenceCover()), (7, DifferenceCover(7, (1, 2, 4)))]
)
def test_finds_full_windows_at_every_offset_and_ignores_shorter_matches(
    spark, window, cover
):
    rng, texts = random.Random(3), []
    for first_offset in range(cover.period):
        for second_offset in range(cover.period):
            for passage in random_words(rng, window), random_words(rng, window - 1):
                texts += [
                    random_words(rng, first_offset, "klm") + passage,
                    random_words(rng, second_offset, "xyz") + passage,
                ]
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, texts))), window, cover=cover
    )


def test_removal_preserves_columns_whitespace_and_unaffected_rows(spark):
    passage = " ".join(random_words(random.Random(4), 20))
    unaffected_rows = [(1, f"  {passage}\n"), (4, None), (5, ""), (6, " short\ttext ")]
    rows = unaffected_rows + [
        (2, f"Before,\n{passage} \tand  after."),
        (3, passage),
        (3, passage),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        add_conflicting_columns(unaffected_rows + [(2, "Before,\nand  after.")]),
    )


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
