import random
from collections import Counter

import pytest

from stitchwork.llm.domains import fit_domain_classifier
from stitchwork.llm.mixing import fit_mixture
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, random_words

DOMAIN_ALPHABETS = {"news": "abcd", "code": "efgh", "law": "ijkl"}
WEIGHTS = {"news": 2, "code": 5, "law": 3}


def generate_documents(count):
    """Yield (doc_id, text, domain) rows. Most are news; every tenth text may mix two domains."""
    rng = random.Random(12)
    vocabularies = {
        domain: random_words(rng, 300, alphabet)
        for domain, alphabet in DOMAIN_ALPHABETS.items()
    }
    for doc_id in range(count):
        domain, secondary_domain = rng.choices(list(DOMAIN_ALPHABETS), [7, 2, 1], k=2)
        words = vocabularies[domain] + vocabularies[secondary_domain] * (
            doc_id % 10 == 0
        )
        yield doc_id, " ".join(rng.choices(words, k=rng.randint(20, 80))), domain


LABELLED_ROWS = list(generate_documents(3000))
ROWS = [row[:2] for row in LABELLED_ROWS] + [
    (None, LABELLED_ROWS[1][1]),
    (-1, None),
    (-2, ""),
    LABELLED_ROWS[2][:2],
]


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, label string")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [row[::2] for row in LABELLED_ROWS[:900]] + [
        (None, "law"),
        (5, None),
        (6, "unlisted"),
    ]
    return fit_domain_classifier(
        docs, make_labels_df(spark, labels), [*DOMAIN_ALPHABETS, "without_examples"]
    )


def test_expected_and_sampled_token_shares_match_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, WEIGHTS)
    rate_rows = collect_rows(mixture.rates(docs))
    total_tokens = sum(len((text or "").split()) for _, text in ROWS)
    assert len(rate_rows) == len(ROWS) and min(row[4] for row in rate_rows) >= 0
    for domain, weight in WEIGHTS.items():
        domain_tokens = [
            (n * dict(p)[domain], rate, copies)
            for _, n, _, p, rate, copies in rate_rows
        ]
        expected_share = sum(n * rate for n, rate, _ in domain_tokens) / total_tokens
        sampled_share = sum(n * copies for n, _, copies in domain_tokens) / total_tokens
        assert expected_share == pytest.approx(weight / 10, abs=0.001)
        assert sampled_share == pytest.approx(weight / 10, abs=0.03)
    predicted_domains = {row[0]: row[2] for row in rate_rows}
    assert all(
        predicted_domains[doc_id] == domain
        for doc_id, _, domain in LABELLED_ROWS[900:]
        if doc_id % 10
    )

    sampled_df = mixture.sample(docs.repartition(5))
    assert sampled_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "domain",
        "rate_",
        "copy_",
    ]
    expected_counts = Counter(
        doc_id for doc_id, *_, copies in rate_rows for _ in range(copies)
    )
    assert Counter(row[0] for row in collect_rows(sampled_df)) == expected_counts


def test_rates_stay_within_bounds_when_targets_are_infeasible(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"law": 1}, max_rate=2, max_steps=8)
    single_domain_rows = [
        row
        for row in collect_rows(mixture.rates(docs))
        if row[1] and (row[0] or 0) % 10
    ]
    assert {
        rate for _, _, domain, _, rate, _ in single_domain_rows if domain == "law"
    } == {2}
    assert all(
        0 <= rate < 0.5
        for _, _, domain, _, rate, _ in single_domain_rows
        if domain != "law"
    )
    assert mixture.expected["law"] < mixture.targets["law"] / 3


def test_downsamples_only_low_quality_text_despite_shared_vocabulary(spark):
    corruptions = {
        0: lambda text: text.replace(" ", "### "),
        1: lambda text: (text[:20] + " ") * 12,
    }
    rows = [
        (n, corruptions.get(n % 7, str)(text)) for n, text, _ in LABELLED_ROWS[:1400]
    ]
    labels_df = make_labels_df(
        spark, [(n, "poor" if n % 7 in corruptions else "good") for n in range(700)]
    )
    docs_df = documents(spark, rows)
    weights = {"good": 95, "poor": 5}
    mixture = fit_mixture(
        docs_df, fit_domain_classifier(docs_df, labels_df, list(weights)), weights
    )
    rates = {row[0]: row[4] for row in collect_rows(mixture.rates(docs_df))}
    assert (
        sum((rates[n] > 1) != (n % 7 in corruptions) for n in range(700, 1400)) >= 690
    )


def test_counts_all_tokens_in_long_text(spark, docs, classifier):
    long_text_df = documents(spark, [(1, f"{LABELLED_ROWS[1][1]} " * 5000)])
    ((_, token_count, domain, *_),) = collect_rows(
        fit_mixture(docs, classifier, {}).rates(long_text_df)
    )
    assert (token_count, domain) == (
        5000 * len(LABELLED_ROWS[1][1].split()),
        LABELLED_ROWS[1][2],
    )


def test_empty_tables(spark, docs, classifier):
    empty_df = documents(spark, [])
    assert_rows(fit_mixture(empty_df, classifier, WEIGHTS).sample(empty_df), [])
    untrained = fit_domain_classifier(docs, make_labels_df(spark, []), list(WEIGHTS))
    assert fit_mixture(docs, untrained, WEIGHTS).sample(docs).toArrow().num_rows == len(
        ROWS
    )
