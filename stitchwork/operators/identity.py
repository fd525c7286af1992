"""Identity resolution: groups keys that are transitively linked by shared identifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from stitchwork.functions.text import is_blank
from stitchwork.operators.components import connected_components
from stitchwork.operators.frames import unpivot_columns
from stitchwork.sources.folders import create_scratch_dir


def link_by_identifiers(
    df: DataFrame, key: str, identifier_columns: Sequence[str]
) -> DataFrame:
    """Return each distinct key with its ``group_id`` (the group's smallest key) and ``group_size``.

    Two keys are linked if their rows share a non-blank value in the same column. Keys that share
    a value are connected to the smallest of them rather than pairwise, so even a very common
    value adds only one edge per key.
    """
    spark = df.sparkSession
    join_keys = ["column_name", "value"]
    identifiers_df = unpivot_columns(df, [key], identifier_columns).filter(
        ~is_blank(col("value"))
    )
    result_dir = create_scratch_dir(spark, "identity")
    with create_scratch_dir(spark, "components") as scratch_dir:
        key_ranges_df = identifiers_df.groupBy(join_keys).agg(
            F.min(key).alias("a"), F.max(key).alias("last")
        )
        shared_df = scratch_dir.store(key_ranges_df.filter("a != last").drop("last"))
        edges_df = identifiers_df.join(shared_df, join_keys).select(
            "a", col(key).alias("b")
        )
        labels_df = result_dir.store(
            connected_components(edges_df, scratch_dir).toDF(key, "group_id")
        )
    sizes_df = labels_df.groupBy("group_id").agg(expr("count(*) AS size"))
    linked_df = labels_df.join(result_dir.store(sizes_df), "group_id")
    return (
        df.select(key)
        .distinct()
        .join(linked_df, key, "left")
        .select(
            key,
            coalesce("group_id", key).alias("group_id"),
            expr("coalesce(size, 1) AS group_size"),
        )
    )
