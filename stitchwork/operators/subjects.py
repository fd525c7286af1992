"""Find a data subject's rows in an encrypted table for access and erasure requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from stitchwork.functions.cipher import Cipher
from stitchwork.functions.text import named, null_if_blank
from stitchwork.operators.frames import unpivot_columns
from stitchwork.sources.folders import create_scratch_dir

_DETAIL_COLUMNS = ["column_name", "detail"]


def _repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregation so that adaptive query execution can split skewed join
    keys, which it does only when both sides of the join come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")


class SubjectSearch:
    """Match requests to the keys whose rows contain a requested identifier in the same column.

    Encryption is deterministic, so the requests are encrypted and nothing is decrypted. Values
    accidentally stored in plaintext also match. Blank identifiers never match.

    The table is searched once, on construction. Identifiers are deduplicated first, so a stored
    value joins to at most two lookup rows, however many requests contain it. The persisted matches
    hold identifiers only as ciphertext, and are deleted on exit when the search is used as a
    context manager.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        stored_df: DataFrame,
        key: str,
        columns: Sequence[str],
        cipher: Cipher,
    ):
        self._stored = stored_df
        self._key = key
        self._columns = list(columns)
        normalized_df = requests_df.withColumns(
            {name: null_if_blank(named(name)) for name in columns}
        )
        self._requests = normalized_df.withColumns(
            {name: cipher.encrypt(named(name)) for name in columns}
        )
        lookup_df = (
            unpivot_columns(normalized_df, [], columns)
            .distinct()
            .withColumn("detail", cipher.encrypt(col("value")))
            .withColumn("value", explode(array("value", "detail")))
        )
        matches_df = unpivot_columns(stored_df, [key], columns).join(
            lookup_df, ["column_name", "value"]
        )
        self._work = create_scratch_dir(stored_df.sparkSession, "subject-search")
        self._holders = self._work.store(
            matches_df.select(*_DETAIL_COLUMNS, key).distinct()
        )

    def __enter__(self) -> "SubjectSearch":
        return self

    def __exit__(self, *_) -> None:
        self._work.discard()

    def _details(self, df: DataFrame, id_column: str) -> DataFrame:
        return unpivot_columns(df, [id_column], self._columns).withColumnRenamed(
            "value", "detail"
        )

    def per_request(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``request_id`` that matched its key. ``df`` must be unique by key."""
        matches_df = self._details(self._requests, "request_id").join(
            self._holders, _DETAIL_COLUMNS
        )
        return (
            matches_df.select("request_id", self._key)
            .distinct()
            .join(_repartition_for_skew_join(df), self._key)
        )

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matched any request."""
        return df.join(self._holders, self._key, "left_semi")

    def erase(self, columns: Sequence[str]) -> DataFrame:
        """Return the stored rows with ``columns`` set to null for matched keys, and an ``erased``
        flag marking the affected rows."""
        matched_keys_df = _repartition_for_skew_join(
            self._holders.select(self._key).distinct()
        )
        flagged_df = self._stored.join(
            matched_keys_df.withColumn("erased", lit(True)), self._key, "left"
        )
        redacted_columns = {
            name: when(isnull("erased"), named(name)) for name in columns
        }
        erased_df = flagged_df.withColumns(
            {**redacted_columns, "erased": isnotnull("erased")}
        )
        return erased_df.select(*map(named, self._stored.columns), "erased")

    def match_counts(self) -> DataFrame:
        """Count the matched keys per ``request_id`` without materializing every request-key pair.

        A shared address can appear in many requests and many keys. To avoid a join explosion, each
        request uses the precomputed count for its most frequent identifier and only enumerates
        the keys of its other identifiers.
        """
        matches_df, key = self._holders, self._key
        subjects_df = self._requests.select(
            "request_id", struct(self._columns).alias("person")
        )
        identifiers_df = self._details(
            subjects_df.select("person", "person.*").distinct(), "person"
        )
        ranked_df = (
            identifiers_df.join(
                _repartition_for_skew_join(matches_df.groupBy(_DETAIL_COLUMNS).count()),
                _DETAIL_COLUMNS,
            )
            .groupBy("person")
            .agg(
                sort_array(
                    collect_list(struct("count", *_DETAIL_COLUMNS)), False
                ).alias("ranked")
            )
        )
        top_counts_df = ranked_df.selectExpr("person", "ranked[0].count AS found")
        other_identifiers_expr = "inline(slice(ranked, 2, size(ranked)))"
        additional_counts_df = (
            ranked_df.selectExpr("person", "ranked[0] AS top", other_identifiers_expr)
            .join(matches_df, _DETAIL_COLUMNS)
            .select("person", key, "top.column_name", "top.detail")
            .join(matches_df, [*_DETAIL_COLUMNS, key], "left_anti")
            .groupBy("person")
            .agg(count_distinct(key).alias("found"))
        )
        totals_df = (
            top_counts_df.union(additional_counts_df)
            .groupBy("person")
            .agg(F.sum("found").alias("found"))
        )
        request_counts_df = subjects_df.join(
            _repartition_for_skew_join(totals_df), "person", "left"
        )
        return request_counts_df.selectExpr(
            "request_id", "coalesce(found, 0) AS quote_count"
        )
