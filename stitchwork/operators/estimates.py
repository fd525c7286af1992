"""Approximate aggregations based on mergeable sketches, whose size does not grow with the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

_SKETCH_GROUPS = 256
_HLL_BITS = 16


def _assign_sketch_groups(df: DataFrame) -> DataFrame:
    """Assign input partitions to a fixed number of ``_part`` groups. Aggregating these first
    avoids merging the sketches of all partitions in a single task."""
    return df.withColumn("_part", pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))


def approx_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return non-null values found in at least a ``support`` fraction of rows, with estimated counts.

    The count error is below ``support / 10`` of the row count. To avoid false negatives, values
    with a frequency as low as two thirds of ``support`` may also be returned.
    """
    groups = _assign_sketch_groups(df.filter(isnotnull(column))).groupBy("_part")
    # Each group emits its top-k values, plus its row count under a null item.
    top_k_df = groups.agg(
        expr(
            f"approx_top_k(`{column}`, {int(20 / support)}, {int(100 / support)}) AS common"
        ),
        expr("array(named_struct('item', NULL, 'count', count(*))) AS size"),
    )
    counts_df = (
        top_k_df.selectExpr("inline(concat(common, size))").groupBy("item").sum("count")
    )
    sorted_df = counts_df.toDF(column, "estimated_records").sort(
        desc("estimated_records")
    )
    with_total_df = sorted_df.limit(int(2 / support) + 1).agg(
        collect_list(struct("*")).alias("found"),
        F.max("estimated_records").alias("total_records"),
    )
    is_frequent = col("estimated_records") >= 0.75 * support * col("total_records")
    candidates_df = with_total_df.select(inline("found"), "total_records")
    return candidates_df.filter(isnotnull(column) & is_frequent)


def approx_distinct_counts(
    df: DataFrame, period: Column, columns: Mapping[str, Column]
) -> DataFrame:
    """Return row counts and approximate distinct counts per period, and overall as period "all".

    The standard error is about 0.4%. The overall row merges the per-period HyperLogLog sketches,
    so the input is scanned only once.
    """
    groups = _assign_sketch_groups(df).groupBy("_part", period.alias("period"))
    sketches_df = groups.agg(
        count("*").alias("record_count"),
        *[
            hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in columns.items()
        ],
    )
    rollup_df = sketches_df.withColumn("period", explode(array("period", lit("all"))))
    zero_total_df = df.sparkSession.sql("SELECT 'all' AS period, 0L AS record_count")
    return (
        rollup_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("record_count").alias("record_count"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns],
        )
    )


def approx_quantiles(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    levels: Sequence[int],
    denominator: int,
) -> DataFrame:
    """Return ``row_count`` and each column's approximate quantile per group and ``level``.

    Each estimate is a value from the input, with a rank error of at most 0.01% of the group's rows.

    :param denominator: the divisor that converts levels to fractions, such as 100 for percentiles
    """
    fractions = [level / denominator for level in levels]
    # A single task merges all sketches of a group, so limit them to a few per core.
    num_sketch_tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    groups = df.coalesce(max(num_sketch_tasks, _SKETCH_GROUPS)).groupBy(group_col)
    quantiles_df = groups.agg(
        count("*").alias("row_count"),
        *[percentile_approx(name, fractions, 10_000).alias(name) for name in columns],
    )
    per_level = inline(arrays_zip(lit(list(levels)).alias("level"), *columns))
    return quantiles_df.select(group_col, "row_count", per_level).select(
        group_col, "level", "row_count", *columns
    )
