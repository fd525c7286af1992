"""Helpers for document tables: unique integer keys, labelled examples and text normalisation."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from stitchwork.sources.folders import create_scratch_dir
from stitchwork.sources.inputs import require_columns

MAX_BROADCAST_KEYS = 2_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lower-cased column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lower case, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return make_valid_utf8("text").alias("text")


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Join documents to a sample of the labels and return ``doc_id``, ``text`` and ``label``.

    The sample is the ``max_examples`` ids with the lowest hashes, which limits the broadcast size.
    Null ids and labels are dropped. If an id has several labels, the maximum is used.
    """
    non_null_df = labels_df.select("doc_id", "label").dropna()
    deduplicated_df = non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_df = deduplicated_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    return docs_df.select("doc_id", valid_utf8_text()).join(
        broadcast(sample_df), "doc_id"
    )


def _hint_shuffle_hash(results_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting the texts. Results are never broadcast because
    they grow with the corpus and their compressed size is a poor estimate of their memory use.
    """
    return results_df.hint("shuffle_hash")


def _prepare_filter_keys(keys_df: DataFrame, key_column: str) -> DataFrame:
    """Prepare keys for a filtering join, broadcasting small sets to avoid shuffling the texts."""
    filter_df = keys_df.select(col("key").alias(key_column))
    return (
        broadcast(filter_df)
        if filter_df.count() <= MAX_BROADCAST_KEYS
        else _hint_shuffle_hash(filter_df)
    )


class Corpus:
    """A deterministically ordered view of a table with an integer ``doc_id`` and a ``text``.

    Rows with the same ``doc_id`` and ``text`` count as one document and all receive its result.
    Documents are ordered by id with nulls last, then by text digest. Each document gets a ``key``
    that follows this order. If the ids are unique, the key is the id.

    :ivar texts: one row of ``key`` and ``text`` per document
    :ivar ids: one row of ``key`` and ``doc_id`` per document
    :ivar size: the total size of all texts in bytes
    """

    def __init__(self, docs_df: DataFrame):
        require_columns(docs_df, ["doc_id", "text"])
        self.spark = docs_df.sparkSession
        self._key = unique_column_name(docs_df, "key")
        self._found = unique_column_name(docs_df, "found")
        id_stats_df = docs_df.groupBy("doc_id").agg(
            expr("count(doc_id) = 1 AS single"), expr("sum(octet_length(text)) AS size")
        )
        has_unique_ids, total_bytes = id_stats_df.agg(
            bool_and("single"), F.sum("size")
        ).first()
        self.size = total_bytes or 0
        if has_unique_ids is False:
            self._rows = self._numbered(docs_df)
            self._documents = self._without_repeats(self._rows)
        else:
            self._rows = self._documents = docs_df.withColumn(
                self._key, col("doc_id").cast("long")
            )
        self.texts = self._documents.select(col(self._key).alias("key"), "text")
        self.ids = self._documents.select(col(self._key).alias("key"), "doc_id")

    def _numbered(self, docs_df: DataFrame) -> DataFrame:
        sort_key = struct(
            isnull("doc_id").alias("unnamed"),
            coalesce("doc_id", lit(0)).alias("id"),
            coalesce(sha2("text", 256), lit("")).alias("digest"),
        )
        sortable_df = docs_df.withColumn(self._found, sort_key)
        sorted_df = sortable_df.select(self._found).distinct().orderBy(self._found)
        keys_df = sorted_df.withColumn(self._key, monotonically_increasing_id())
        return sortable_df.join(
            create_scratch_dir(self.spark, "keys").store(keys_df), self._found
        ).drop(self._found)

    def _without_repeats(self, df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(self._key).orderBy(self._found)
        ranked_df = df.withColumn(self._found, xxhash64(struct("*").cast("string")))
        ranked_df = ranked_df.withColumn(self._found, row_number().over(key_window))
        return ranked_df.filter(col(self._found) == 1).drop(self._found)

    def texts_of(self, results_df: DataFrame) -> DataFrame:
        """Join each result to its document's ``text`` on ``key``."""
        return self.texts.join(_hint_shuffle_hash(results_df), "key")

    def report(self, results_df: DataFrame) -> DataFrame:
        """Left join each row's ``key``, ``doc_id`` and ``text`` to the results on ``key``."""
        rows_df = self._rows.select(col(self._key).alias("key"), "doc_id", "text")
        return rows_df.join(_hint_shuffle_hash(results_df), "key", "left")

    def rewrite(
        self, results_df: DataFrame, rewrite_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Replace ``text`` with ``rewrite_fn(text, result)`` in rows that have a result, keeping
        all columns. Rows whose rewritten text is null are dropped."""
        results_df = _hint_shuffle_hash(results_df.toDF(self._key, self._found))
        joined_df = self._rows.join(results_df, self._key, "left")
        has_no_result = isnull(self._found)
        rewritten_text = rewrite_fn(when(~has_no_result, col("text")), col(self._found))
        text = explode(
            array(when(has_no_result, col("text")).otherwise(rewritten_text))
        )
        rewritten_df = joined_df.withColumn("text", text).filter(
            has_no_result | isnotnull("text")
        )
        return rewritten_df.drop(self._key, self._found)

    def without(self, keys_df: DataFrame, repeated_rows: bool = True) -> DataFrame:
        """Return the rows whose ``key`` is not in ``keys_df``, keeping all columns."""
        rows_df = self._rows if repeated_rows else self._documents
        return rows_df.join(
            _prepare_filter_keys(keys_df, self._key), self._key, "left_anti"
        ).drop(self._key)
