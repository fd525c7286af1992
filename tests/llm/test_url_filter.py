import pytest
from pyspark.sql.functions import collect_list, expr

from stitchwork.llm import url_filter
from stitchwork.llm.jobs import URL_RULES
from stitchwork.llm.url_filter import apply_url_rules
from tests.helpers import assert_rows, make_df

RULES = [
    *URL_RULES,
    ("Ads.Example.net", None, "block"),
    ("a.test", "/x", "allow"),
    ("test", "/xyz", "block"),
    ("both.test", "p", "allow"),
    ("both.test", "/p", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "http://A.B.Example.ORG/en/19?q#f",
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?u=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x?y://É.com/de/a\nb://c", "É.com", "/de/a\nb://c", "com/de/", "block"),
    ("http://com/de", "com", "/de", None, "allow"),
    (
        "http://..com/fr/" + "é" * 50_000,
        "..com",
        "/fr/" + "é" * 50_000,
        "com/fr/",
        "allow",
    ),
    ("http://m.ads.example.net", "m.ads.example.net", "", "ads.example.net", "block"),
    ("http://a.test/xyz", "a.test", "/xyz", "a.test/x", "allow"),
    ("http://both.test/page", "both.test", "/page", "both.test/p", "block"),
    ("http://example.net/", "example.net", "/", None, "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, cases, rules=RULES, **options):
    pages_df = make_df(spark, [case[:1] for case in cases], "url string")
    rules_df = make_df(spark, rules, "host string, path string, verdict string")
    return apply_url_rules(pages_df, rules_df, **options)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_PREFIXES", broadcast_limit)
    result_df = run_url_filter(spark, CASES + CASES[:2])
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(result_df, CASES + CASES[:2])


def test_hash_prefix_collision_is_not_a_match(spark):
    hosts_df = spark.range(200_000).selectExpr("concat('h', id, '.test') AS host")
    hash_prefix = expr("left(sha2(host, 256), 8)")
    hosts_by_prefix_df = hosts_df.groupBy(hash_prefix).agg(
        collect_list("host").alias("all")
    )
    blocked_host, colliding_host = hosts_by_prefix_df.filter("size(all) = 2").first()[
        "all"
    ]
    cases = [
        (f"http://{blocked_host}/", blocked_host, "/", blocked_host, "block"),
        (f"http://{colliding_host}/", colliding_host, "/", None, "allow"),
    ]
    assert_rows(run_url_filter(spark, cases, [(blocked_host, "", "block")]), cases)


def test_empty_tables(spark):
    assert_rows(run_url_filter(spark, []), [])
    assert_rows(
        run_url_filter(spark, CASES[:1], [], default="block"),
        [(*CASES[0][:3], None, "block")],
    )


def test_preserves_input_columns_with_conflicting_names(spark):
    pages_df = make_df(
        spark, [(CASES[0][0], 1, 2, 3)], "url string, Host int, place int, winner int"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES, "host string, path string, verdict string")
    )
    assert result_df.columns == [*pages_df.columns, "host_", "path", "rule", "verdict"]
    assert_rows(result_df, [(CASES[0][0], 1, 2, 3, *CASES[0][1:])])
