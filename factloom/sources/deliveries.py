"""Read deliveries: batches of CSV, Parquet, XLSX and JSON files, some of which may be missing, unsupported or corrupt.

A delivery is a DataFrame of `file_id`, `file_path` and `content`, so files are distributed across the cluster as
ordinary rows. `folders.read_folder_files` builds one from a folder. Bad files are reported and never fail the job.
"""

from collections.abc import Callable, Sequence
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from factloom.operators.frames import spread, union_all
from factloom.sources import csv_files, json_files, parquet_files, xlsx_files
from factloom.sources.payloads import BYTES_PER_TASK
from factloom.storage import stage

# The reader for each supported file extension.
READERS = {
    "csv": csv_files,
    "parquet": parquet_files,
    "xlsx": xlsx_files,
    "json": json_files,
}
FORMATS = tuple(READERS)

_DECLARABLE_TYPES = (StringType(), DoubleType(), LongType(), BooleanType())


class ParsedFiles(NamedTuple):
    """Typed rows from all successfully loaded files, and one problem row per failed file or rejected CSV line."""

    rows: DataFrame
    problems: DataFrame


def from_binary_files(binary_files: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame from Spark's `binaryFile` source to a delivery.

    That source skips empty files and names that start with `_` or `.`; `folders.read_folder_files` includes them.
    """
    return binary_files.select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("file_path"), "content"
    )


def extension() -> Column:
    """Return the lowercase extension of `file_path` with its dot, or an empty string. Leading dots in a name are ignored."""
    return F.lower(
        F.regexp_extract(
            F.substring_index("file_path", "/", -1), r"[^.]\.*(\.[^.]*)\z", 1
        )
    )


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Return the existing files with the format's extension, distributed across tasks for parsing."""
    return spread(files, BYTES_PER_TASK).filter(
        (extension() == f".{file_format}") & F.isnotnull("content")
    )


def read_source_files(
    files: DataFrame,
    schema: StructType | str,
    formats: Sequence[str] = FORMATS,
    hold: Callable[..., DataFrame] = stage,
) -> ParsedFiles:
    """Read all files of the given formats into one table with the declared schema, parsing each file once.

    Columns are matched by exact name; missing columns are null and extra ones are ignored. Supported types are `string`,
    `double`, `bigint` and `boolean`. Rows also include `file_id`, `file_format` and, for JSON and XLSX, `row_label`.
    `hold` materializes intermediate results that several steps reuse, and defaults to `stage`.
    """
    target_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    unsupported = [
        field.name for field in target_schema if field.dataType not in _DECLARABLE_TYPES
    ]
    if unsupported:
        raise ValueError(
            f"Declared columns must be string, double, bigint or boolean: {unsupported}"
        )
    parsed_df, problems_df = _parse(
        files, formats, lambda reader, df: reader.read_rows(df, target_schema), hold
    )
    return ParsedFiles(
        parsed_df.filter(F.isnotnull("row")).select(
            "file_id", "file_format", "row_label", "row.*"
        ),
        problems_df,
    )


def read_cells(files: DataFrame) -> ParsedFiles:
    """Read files with unknown schemas as one row per non-null cell, with its position, column name, kind and text."""
    parsed_df, problems_df = _parse(
        files, FORMATS, lambda reader, df: reader.read_cells(df), stage
    )
    columns = (
        "file_id",
        "file_format",
        "row_label",
        "column_no",
        "column_name",
        "kind",
        "text",
    )
    return ParsedFiles(
        parsed_df.filter(F.isnotnull("text")).select(*columns), problems_df
    )


def get_file_outcomes(files: DataFrame) -> DataFrame:
    """Return each file's `extension` and `outcome`: `loaded`, `not_found`, `unsupported` or `unreadable`."""
    failures_df = read_source_files(files, "any_column string").problems.filter(
        F.isnull("rejected_line")
    )
    joined_df = files.select("file_id", extension().alias("extension")).join(
        failures_df, "file_id", "left"
    )
    return joined_df.select(
        "file_id", "extension", F.coalesce("problem", F.lit("loaded")).alias("outcome")
    )


def _parse(
    files: DataFrame,
    formats: Sequence[str],
    read_fn: Callable[[ModuleType, DataFrame], DataFrame],
    hold: Callable[..., DataFrame],
) -> ParsedFiles:
    """Route each file to the reader for its format and return the parsed rows and any problems.

    With multiple formats, files are first partitioned by route in one pass, so each reader scans only its own payloads.
    """
    file_format = F.substr(extension(), F.lit(2))
    route = F.when(F.isnull("content"), "not_found").when(
        file_format.isin(*FORMATS), file_format
    )
    excluded_formats = [name for name in FORMATS if name not in formats]
    routed_df = files.filter(~file_format.isin(excluded_formats)).select(
        "file_id", "file_path", "content", route.otherwise("unsupported").alias("route")
    )
    if len(formats) > 1:
        routed_df = hold(routed_df, "route")

    def parse_format(format_name: str) -> DataFrame:
        format_df = spread(routed_df, BYTES_PER_TASK).filter(
            F.col("route") == format_name
        )
        return read_fn(READERS[format_name], format_df).withColumn(
            "file_format", F.lit(format_name)
        )

    rejected_df = routed_df.filter(~F.col("route").isin(*FORMATS)).select(
        "file_id", F.col("route").alias("problem")
    )
    null_cols = dict.fromkeys(
        ("row_label", "rejected_line"), F.lit(None).cast("string")
    )
    parsed_df = hold(
        union_all([*map(parse_format, formats), rejected_df.withColumns(null_cols)])
    )

    problem = F.coalesce(
        "problem", F.when(F.isnotnull("rejected_line"), "too_many_fields")
    ).alias("problem")
    problems_df = parsed_df.select("file_id", problem, "rejected_line").filter(
        F.isnotnull("problem")
    )
    return ParsedFiles(
        parsed_df, routed_df.select("file_id", "file_path").join(problems_df, "file_id")
    )
