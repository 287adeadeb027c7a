"""Exact medians for groups of any size. Spark's built-in `median` buffers a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.operators.groups import join_aggregate
from factloom.storage import stage


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `lower_middle` and `upper_middle` of each group's non-null values; they are equal for an odd count.

    Counts per distinct value are range-partitioned across the cluster. A group's row count in each partition
    identifies the partitions that contain its middle ranks, and only those are sorted.
    """
    value_counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    partitioned_df = stage(
        value_counts_df.repartitionByRange(*keys, value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    group_size = F.sum("_size").over(group_window)
    median_partitions_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_slice"))
                - F.col("_size"),
                "_lower_rank": F.shiftright(group_size + 1, 1),
                "_upper_rank": F.shiftright(group_size, 1) + 1,
            }
        )
        .filter("_before < _upper_rank AND _before + _size >= _lower_rank")
    )

    rank = F.col("_before") + F.sum("_copies").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    return (
        join_aggregate(partitioned_df, median_partitions_df, [*keys, "_slice"], "inner")
        .withColumn("_rank", rank)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.expr("_rank >= _lower_rank"), F.col(value_col))).alias(
                "lower_middle"
            ),
            F.min(F.when(F.expr("_rank >= _upper_rank"), F.col(value_col))).alias(
                "upper_middle"
            ),
        )
    )
