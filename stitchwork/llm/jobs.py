"""Predefined corpus jobs that take a Spark session and a directory of Parquet tables.

Report jobs apply a single operator to a whole table. Pipeline stages also take the previous stage's
output and return the documents for the next stage.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    trim,
    try_element_at,
    when,
)

from stitchwork.llm import license_scan, toxicity
from stitchwork.llm.decontamination import drop_contaminated, find_contamination
from stitchwork.llm.domains import fit_domain_classifier
from stitchwork.llm.minhash import MinHash
from stitchwork.llm.mixing import Mixture, fit_mixture
from stitchwork.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from stitchwork.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from stitchwork.llm.suffix_dedup import find_repeated_bytes
from stitchwork.llm.url_filter import apply_url_rules
from stitchwork.llm.vector_search import quantize, top_inner_products
from stitchwork.llm.warc import Archive, ArchiveSettings
from stitchwork.sources.folders import Location, create_run_dir
from stitchwork.sources.inputs import create_settings_df, repartition_small_input

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
LOW_QUALITY = "low_quality"
# High-quality text is weighted by language. Low-quality text is one domain across all languages.
DOMAIN_WEIGHTS = {"en": 0.49, "de": 0.16, "es": 0.16, "fr": 0.16, LOW_QUALITY: 0.03}
# Pages have no capture timestamp, so use a fixed one to keep the archive reproducible.
CAPTURE_DATE = datetime(2024, 1, 1, tzinfo=UTC)

_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning small inputs for parallelism."""
    source = Location(spark, data_dir) / f"{name}.parquet"
    return repartition_small_input(
        spark.read.parquet(source.path), source, _BYTES_PER_TASK
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def _fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _fit_domain_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> Mixture:
    training_docs = read_table(spark, data_dir, "documents")
    quality = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labels = quality.join(training_docs.select("doc_id", "lang"), "doc_id").withColumn(
        "label", domain
    )
    return fit_mixture(
        docs,
        fit_domain_classifier(training_docs, labels, list(DOMAIN_WEIGHTS)),
        DOMAIN_WEIGHTS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the rest."""
    report = find_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return report.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching rule in ``URL_RULES`` to each page, allowing unmatched URLs."""
    rules = create_settings_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte spans seen in an earlier one, and hash the rest."""
    return find_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner product matches for every 20th embedding, quantized to 1/64 steps."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match ``DOMAIN_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    posterior_cols = [
        coalesce(try_element_at("posteriors", lit(domain)), lit(0.0)).alias(
            f"p_{domain}"
        )
        for domain in DOMAIN_WEIGHTS
    ]
    rates = _fit_domain_mixture(spark, docs, data_dir).rates(docs)
    return rates.select(
        "doc_id", "n_tokens", "domain", "rate", "copies", *posterior_cols
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a benchmark item on at least 11 of 13 consecutive words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared directory and list the records read back."""
    archive = Archive(create_run_dir(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"), ArchiveSettings(CAPTURE_DATE))
    pages = archive.pages(
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest training example.

    One third of the labels are held out from training.
    """
    scored = _fit_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    nearest = get("evidence", 0)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names verbatim and all detected license notices."""
    template_rows = license_scan.NAMING_PHRASES + license_scan.NOTICES
    templates = create_settings_df(spark, template_rows, license_scan.TEMPLATE_COLUMNS)
    scan = license_scan.scan_licenses(
        read_table(spark, data_dir, "documents"), templates
    )
    return scan.documents.selectExpr(
        "doc_id",
        "n_words",
        "n_exact AS n_base",
        "first_exact AS first_word",
        "last_exact AS last_word",
        "array_join(exact_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: drop toxic documents using a model trained on the labelled data in ``data_dir``."""
    return _fit_toxicity_model(spark, data_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: keep the first document per cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: remove repeats of earlier 20-word passages and recompute ``n_chars`` if present."""
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", coalesce(length, "n_chars"))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: drop documents that overlap a benchmark item in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: resample documents so that the token distribution matches ``DOMAIN_WEIGHTS``."""
    return _fit_domain_mixture(spark, docs, data_dir).sample(docs)
