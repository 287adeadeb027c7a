"""Chunked processing jobs: source export, resumable transforms and assembly of per-chunk replies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.values import flatten_value
from factloom.operators.frames import union_all
from factloom.plans.transforming import FILINGS
from factloom.plans.warehouse import output_path, publish, read_table
from factloom.quality.checks import ERRORS, passing
from factloom.quality.dimensions import check_dimension
from factloom.quality.validation import inspect_tables
from factloom.schema import DIMENSIONS
from factloom.sources.chunks import CHUNK_ROWS, export_chunks, read_chunks
from factloom.sources.replies import CHUNK_KEY, assemble_replies, check_reply_columns
from factloom.transforms.resumable import ChunkedRun


def export_source_chunks(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the filings as one Parquet file per chunk of consecutive rows, then read the rows back."""
    output_dir = output_path(spark, output, "chunks")
    export_chunks(
        read_table(spark, warehouse, "source_wide"), output_dir, "row_pos", chunk_rows
    )
    return read_chunks(spark, output_dir).select(
        "row_pos",
        "row_no",
        "chunk_no",
        "name",
        "period",
        "revenue",
        "staff",
        "status",
        "listed",
    )


def resume_chunked_transform(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Stage filing records in two runs, resuming the second from persisted state only, and summarise each chunk."""
    output_dir = output_path(spark, output, "staged records")
    to_records = partial(FILINGS.records, carry=["chunk_no"])

    initial_run = ChunkedRun(spark, output_dir)
    initial_run.load(read_table(spark, warehouse, "source_wide"), "row_pos", chunk_rows)
    initial_run.advance(to_records, max_chunks=len(initial_run.pending()) // 2)

    resumed_run = ChunkedRun(spark, output_dir)
    resumed_run.advance(to_records)
    return (
        resumed_run.records()
        .groupBy("chunk_no", "attribute_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("entity_name").alias("n_entities"),
            F.min("origin").alias("first_row_pos"),
            F.max("origin").alias("last_row_pos"),
        )
    )


def check_output_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that every file in each successful reply has the required columns for its table."""
    return check_reply_columns(read_table(spark, warehouse, "chunk_outputs"))


def assemble_chunk_outputs(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Union valid replies into three tables, report skipped chunks and restart points, and return the records."""
    tables, skipped_chunks, restart_points = assemble_replies(
        read_table(spark, warehouse, "chunk_outputs")
    )
    published = publish(
        spark,
        output,
        "assembled replies",
        **tables._asdict(),
        skipped=skipped_chunks,
        restarts=restart_points,
    )
    return flatten_value(published.read("record"))


def publish_chunk_replies(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Union valid replies, validate their rows once, save the passing rows as a model, and return all its records."""
    raw_tables = assemble_replies(
        read_table(spark, warehouse, "chunk_outputs")
    ).for_validation()
    model = inspect_tables(raw_tables).model(tolerate=ERRORS)
    return flatten_value(model.save(output_path(spark, output, "model")).query())


def assemble_chunk_dimensions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate entities and attributes from valid replies by ID and name, keeping the first row and its chunk key."""
    tables = assemble_replies(
        read_table(spark, warehouse, "chunk_outputs"), ["entity", "attribute"]
    ).for_validation()
    return union_all(
        passing(check_dimension(dimension_df, dimension)).select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.uuid).alias("uuid"),
            F.col(dimension.name).alias("name"),
            F.col(dimension.description).alias("description"),
            *CHUNK_KEY,
        )
        for dimension, dimension_df in zip(DIMENSIONS, tables)
    )
