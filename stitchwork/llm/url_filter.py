"""Allows or blocks URLs by a list of host and path rules, with built-in functions only.

Each URL is expanded into *expressions*: a suffix of its host followed by a prefix of its path, in
those shapes that some rule has. Four-byte hash prefixes are small enough to send to every task
even for a very long list, and discard nearly all expressions that are no rule. Full SHA-256
digests confirm the rest, and the longest confirmed rule decides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
)

from stitchwork.llm.corpus import ascii_lower, unique_column_name
from stitchwork.sources.folders import create_scratch_dir

VERDICTS = ("allow", "block")
MAX_BROADCAST_PREFIXES = 5_000_000


def split_url(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path. Both are empty without a ``://``."""
    text = coalesce(url, lit(""))
    parts = [regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)]
    return ascii_lower(parts[0]), parts[1]


def _add_hash_columns(expressions: DataFrame) -> DataFrame:
    digest = sha2("expression", 256)
    prefix = conv(substring(digest, 1, 8), 16, 10).cast("long")
    return expressions.withColumns({"digest": unhex(digest), "prefix": prefix})


def _compile_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct rule. If it is listed both ways, it blocks."""
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    listed = rules.select(
        ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )
    usable = listed.filter(
        col("host").rlike(r"^[^/]+\z") & col("verdict").isin(*VERDICTS)
    )
    distinct = usable.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    return _add_hash_columns(
        distinct.select(
            concat("host", "path").alias("expression"),
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_length"),
            "verdict",
        )
    )


def _build_lookup_expressions(
    places: DataFrame, label_counts: list[int], lengths: list[int]
) -> DataFrame:
    labels = split("place.host", r"\.")
    path = col("place.path")

    def up_to(sizes: list[int], limit: Column) -> Column:
        return explode(
            F.filter(lit(sorted(sizes)).cast("array<int>"), lambda n: n <= limit)
        )

    shapes = places.withColumn("kept", up_to(label_counts, size(labels)))
    shapes = shapes.withColumn("cut", up_to(lengths, length(path)))
    suffix = array_join(F.slice(labels, -col("kept"), col("kept")), ".")
    return shapes.select("place", concat(suffix, left(path, "cut")).alias("expression"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """The rows, with the ``host`` and ``path`` of their ``url``, its ``rule`` and the ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``, allow or block. It fits that host and its
    subdomains if the URL's path starts with its own. The longest rule wins, and of equally long
    ones that with the longer host. Without one, the rule is null and the verdict the ``default``.

    A null URL has an empty host and path. A rule's null path fits every path, and a missing
    leading slash is added; a rule without a plain host or a known verdict is ignored. A new column
    whose name is taken gets underscores appended.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    compiled = create_scratch_dir(pages.sparkSession, "url-rules").store(
        _compile_rules(rules)
    )
    # The two sets hold at most one number per character of the longest rule.
    count, label_counts, lengths = compiled.agg(
        F.count("*"), collect_set("labels"), collect_set("path_length")
    ).first()
    prefixes = compiled.select("prefix")
    if count <= MAX_BROADCAST_PREFIXES:
        prefixes = broadcast(prefixes)

    host, path = split_url(col("url"))
    place = struct(host.alias("host"), path.alias("path"))
    expressions = _add_hash_columns(
        _build_lookup_expressions(
            pages.select(place.alias("place")), label_counts, lengths
        )
    )
    likely = expressions.drop("expression").join(prefixes, "prefix", "left_semi")
    precedence = struct(length("expression"), "labels", "expression", "verdict")
    winners = (
        likely.join(compiled, ["prefix", "digest"])
        .groupBy("place")
        .agg(F.max(precedence))
    )

    at = unique_column_name(pages, "place")
    winner = unique_column_name(pages, "winner")
    judged = pages.withColumn(at, place).join(winners.toDF(at, winner), at, "left")
    added = {
        "host": col(at)["host"],
        "path": col(at)["path"],
        "rule": col(winner)["expression"],
        "verdict": coalesce(col(winner)["verdict"], lit(default)),
    }
    named = {unique_column_name(pages, name): value for name, value in added.items()}
    return judged.withColumns(named).drop(at, winner)
