"""DataFrame helpers shared by multiple operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

_COPIES_PER_BLOCK = 1000


def unpivot_columns(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_columns`` into ``column_name`` and ``value`` rows, dropping null values."""
    unpivoted_df = df.unpivot(
        list(id_columns), list(value_columns), "column_name", "value"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block pushdown of predicates on it.

    Catalyst pushes a filter below a projection by inlining the expression at every reference. It
    cannot push such a filter below a generator.
    """
    return df.withColumn(name, explode(array(value)))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times. Large counts are split into rebalanced blocks."""
    remaining = explode(expr(f"sequence({count_column}, 1, -{_COPIES_PER_BLOCK})"))
    blocks_df = df.withColumn(count_column, remaining).hint("rebalance")
    copies = explode(expr(f"sequence(1, least({count_column}, {_COPIES_PER_BLOCK}))"))
    return blocks_df.withColumn(count_column, copies).drop(count_column)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, for use in a filter."""
    return df.agg(aggregate).scalar()


def fill_missing_keys(
    report_df: DataFrame, keys: Sequence, leave_null: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each of ``keys`` missing from the report's first column."""
    key, *measures = report_df.columns
    expected_keys_df = report_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(keys))).alias(key)
    )
    padded_df = report_df.unionByName(expected_keys_df, allowMissingColumns=True)
    complete_df = padded_df.groupBy(key).agg(
        *[F.max(name).alias(name) for name in measures]
    )
    return complete_df.fillna(0, [name for name in measures if name not in leave_null])
