"""Helpers for reading warehouse tables and writing job output."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factloom.model import Model
from factloom.schema import Tables
from factloom.session import run_concurrently
from factloom.sources.folders import read_folder_files
from factloom.storage import TableFolder, new_folder_path

logger = logging.getLogger(__name__)

# Schema of a filing in the source files.
FILING_SCHEMA = "name string, period string, revenue double, staff bigint, status string, listed boolean"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, name))


def read_tables(spark: SparkSession, warehouse: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(read_table, spark, warehouse, name) for name in names]
    )


def load_stored_model(spark: SparkSession, warehouse: str) -> Model:
    """Load the model persisted by previous loads."""
    return Model(
        *read_tables(
            spark, warehouse, "model_entities", "model_attributes", "model_records"
        )
    )


def load_raw_tables(spark: SparkSession, warehouse: str) -> Tables:
    """Load the raw tables: the union of multiple sources, transformed but not yet validated."""
    return Tables(
        *read_tables(spark, warehouse, "raw_entities", "raw_attributes", "raw_records")
    )


def source_files(
    spark: SparkSession,
    warehouse: str,
    folder: str | None = None,
    table: str = "source_files",
) -> DataFrame:
    """Read the source files under `folder` if given, otherwise from the warehouse table `table`."""
    return (
        read_folder_files(spark, folder)
        if folder
        else read_table(spark, warehouse, table)
    )


def output_path(spark: SparkSession, output: str | None, label: str) -> str:
    path = str(output or new_folder_path(spark, label))
    logger.info("Writing %s to %s", label, path)
    return path


def publish(
    spark: SparkSession, output: str | None, label: str, **tables: DataFrame
) -> TableFolder:
    """Write a job's tables in a single commit, overwriting the output of any previous run."""
    return TableFolder(spark, output_path(spark, output, label)).replace(tables)
