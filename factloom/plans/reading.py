"""Jobs that read a batch of source files from the warehouse's file table or from the `files` directory.

Each reader also writes a `problems` table recording what failed to load and why.
"""

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.warehouse import FILING_SCHEMA, publish, source_files
from factloom.sources.csv_files import infer_schemas
from factloom.sources.deliveries import (
    get_file_outcomes,
    filter_by_format,
    read_source_files,
)
from factloom.sources.json_files import has_column_layout


def dispatch_source_files(
    spark: SparkSession, warehouse: str, files: str | None = None
) -> DataFrame:
    """Select a reader for each file by extension and return its load status and any failure reason."""
    return get_file_outcomes(source_files(spark, warehouse, files))


def read_csv_sources(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read CSV files with differing headers into one table of filings."""
    return _read(source_files(spark, warehouse, files), "csv", output).drop("row_label")


def read_parquet_sources(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read Parquet files with schema drift into one table of filings."""
    return _read(source_files(spark, warehouse, files), "parquet", output).drop(
        "row_label"
    )


def read_xlsx_sources(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read the first sheet of each Excel workbook into one table of filings."""
    return _read(source_files(spark, warehouse, files), "xlsx", output).drop(
        "row_label"
    )


def read_json_records(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read JSON documents containing an array of records into one table of filings."""
    return _read(
        source_files(spark, warehouse, files).filter(~has_column_layout()),
        "json",
        output,
    ).drop("row_label")


def read_json_columns(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read column-oriented JSON documents into one table of filings, preserving row labels."""
    return _read(
        source_files(spark, warehouse, files).filter(has_column_layout()),
        "json",
        output,
    )


def infer_csv_schemas(
    spark: SparkSession, warehouse: str, files: str | None = None
) -> DataFrame:
    """Infer each CSV file's column types from all its rows to expose schema drift between files."""
    return infer_schemas(filter_by_format(source_files(spark, warehouse, files), "csv"))


def _read(files: DataFrame, file_format: str, output: str | None) -> DataFrame:
    read_result = read_source_files(files, FILING_SCHEMA, [file_format])
    publish(files.sparkSession, output, "file problems", problems=read_result.problems)
    return read_result.rows.drop("file_format")
