"""Consecutive row numbers without a global window, which would run in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 16


def with_row_index(df: DataFrame, pos_col: str, name: str = "row_no") -> DataFrame:
    """Add a zero-based row index ordered by `pos_col`, a unique, non-null integer column that may have gaps.

    Positions are bucketed into blocks of 65,536, which bounds every window partition. A row's index is its index
    within its block plus the row count of earlier blocks. No sampling is used, so task retries are deterministic.
    """
    block = F.shiftright(F.col(pos_col).cast("bigint"), _BLOCK_BITS)
    min_block, max_block, n_nulls = df.agg(
        F.min(block), F.max(block), F.count_if(block.isNull())
    ).first()
    if n_nulls:
        raise ValueError(
            f"Rows cannot be ordered by {pos_col!r}: it is null in {n_nulls} rows"
        )
    if min_block is None:
        return df.withColumn(name, F.lit(None).cast("bigint"))

    bucketed_df = df.withColumn("_block", block - min_block)
    offsets_df = _compute_block_offsets(
        bucketed_df.groupBy("_block").agg(F.count("*").alias("_size")),
        max_block - min_block,
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(pos_col))
    return (
        bucketed_df.join(offsets_df, "_block")
        .withColumn(name, F.col("_offset") + row_number - 1)
        .drop("_block", "_offset")
    )


def _compute_block_offsets(block_sizes_df: DataFrame, max_block: int) -> DataFrame:
    """Compute the exclusive prefix sum of `_size` by recursively grouping blocks into parent blocks."""
    running_total = F.sum("_size").over(Window.partitionBy("_parent").orderBy("_block"))
    blocks_df = block_sizes_df.withColumn(
        "_parent", F.shiftright("_block", _BLOCK_BITS)
    )
    offsets_df = blocks_df.withColumn("_offset", running_total - F.col("_size"))
    max_parent = max_block >> _BLOCK_BITS
    if max_parent:
        parent_sizes_df = blocks_df.groupBy(F.col("_parent").alias("_block")).agg(
            F.sum("_size").alias("_size")
        )
        parent_offsets_df = _compute_block_offsets(parent_sizes_df, max_parent).toDF(
            "_parent", "_base"
        )
        offsets_df = offsets_df.join(parent_offsets_df, "_parent").withColumn(
            "_offset", F.col("_offset") + F.col("_base")
        )
    return offsets_df.select("_block", "_offset")
