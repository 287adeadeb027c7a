"""Split a source into consecutive chunks of bounded size, the unit for exporting, sending and resuming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators.numbering import with_row_index
from factloom.storage import stage

# Default maximum number of rows per chunk.
CHUNK_ROWS = 30_000


def assign_chunks(
    source_df: DataFrame, position: str | None = None, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add zero-based `row_no` and `chunk_no` columns. Every chunk except the last has exactly `chunk_rows` rows.

    `position` is a unique integer column to order by. If omitted, the DataFrame's current row order is used.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be at least 1")
    if position is None:
        staged_df = stage(
            source_df.withColumn("_position", F.monotonically_increasing_id())
        )
        return assign_chunks(staged_df, "_position", chunk_rows).drop("_position")
    return with_row_index(source_df, position).withColumn(
        "chunk_no", F.expr(f"row_no DIV {int(chunk_rows)}")
    )


def export_chunks(
    source_df: DataFrame,
    folder: str,
    position: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Write each chunk as one compressed Parquet file in `folder/chunk_no=<n>`, preserving the source row order.

    The folder must not already exist. An empty source produces one empty chunk, so that its schema is still readable.
    """
    chunks_df = assign_chunks(source_df, position, chunk_rows)
    options = {"compression": "zstd", "maxRecordsPerFile": 0}
    if source_df.isEmpty():
        chunks_df.drop("chunk_no").write.options(**options).parquet(
            f"{folder}/chunk_no=0"
        )
    else:
        sorted_df = chunks_df.repartition("chunk_no").sortWithinPartitions(
            "chunk_no", "row_no"
        )
        sorted_df.write.options(**options).partitionBy("chunk_no").parquet(str(folder))


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported chunks. Filters on `chunk_no` benefit from partition pruning."""
    return spark.read.parquet(str(folder)).withColumn(
        "chunk_no", F.col("chunk_no").cast("bigint")
    )
