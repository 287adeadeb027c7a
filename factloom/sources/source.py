"""Load a source table from a DataFrame or a path and associate it with a transformation key."""

import json
import os
import posixpath
import uuid
from collections.abc import Mapping
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import to_str

from factloom.functions.text import (
    common_kind,
    parse_text,
    infer_text_kind,
    nullify_na_values,
)
from factloom.operators.frames import column_named
from factloom.sources import chunks, members
from factloom.sources.deliveries import FORMATS, READERS, from_binary_files
from factloom.sources.folders import ensure_spark_readable_paths
from factloom.storage import SharedPath, stage

_CSV_DIALECT = {"header": "true", "multiline": "true", "escape": '"'}
_MIXED_CELL_TYPE = pa.struct(
    [("json", pa.string()), ("float", pa.float64()), ("bytes", pa.binary())]
)


class Source:
    """An input table to be transformed into a model.

    Args:
        transformation_key: The key under which the table's transformation is registered.
        data: A Spark or pandas DataFrame, or a path or glob that ends in .csv, .parquet, .xlsx or .json.
        options: Options for Spark's built-in CSV, Parquet or JSON reader; see `load_table`.
    """

    def __init__(
        self,
        transformation_key: str,
        data: Any,
        options: Mapping[str, Any] | None = None,
    ):
        self.transformation_key = transformation_key
        self.data_frame = load_table(data, options)

    def split_data(
        self, max_rows_per_chunk: int = chunks.CHUNK_ROWS, position: str | None = None
    ) -> DataFrame:
        """Split the rows into consecutive chunks by adding `row_no` and `chunk_no` columns."""
        return chunks.assign_chunks(self.data_frame, position, max_rows_per_chunk)

    def export_chunks(
        self,
        folder: str,
        max_rows_per_chunk: int = chunks.CHUNK_ROWS,
        position: str | None = None,
    ) -> None:
        """Write one compressed Parquet file per chunk."""
        chunks.export_chunks(self.data_frame, folder, position, max_rows_per_chunk)


def load_table(data: Any, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Load a table and infer its schema. The reader is selected by file extension, never by content.

    CSV and JSON files are read in multiline mode by default, because a value may span lines. With
    `{"multiLine": False}`, each line is one row and Spark can split a single file across tasks. CSV files matched by
    one glob must have the same header; use `deliveries.read_source_files` for files with different headers.
    A file may have any name. A folder is treated as a Spark-written dataset, so its `_` and `.` files are ignored.

    Raises:
        TypeError: `data` is neither a DataFrame nor a path.
        FileNotFoundError: The path does not exist or the glob has no matches.
        ValueError: The extension is not supported, a file is empty or corrupt, or a CSV line has too many fields.
    """
    if isinstance(data, DataFrame):
        return data
    if isinstance(data, pd.DataFrame):
        return _from_pandas(SparkSession.active(), data)
    if not isinstance(data, (str, os.PathLike)):
        raise TypeError(
            f"A source needs a DataFrame or a path, not {type(data).__name__}"
        )

    spark = SparkSession.active()
    path = os.fspath(data).rstrip("/")
    options = {name.lower(): to_str(value) for name, value in (options or {}).items()}
    sizes = SharedPath(spark, path).matches() if path else {}
    if not sizes:
        raise FileNotFoundError(f"Nothing found at {path!r}")
    file_format = posixpath.splitext(path)[1].lower().removeprefix(".")
    if file_format not in FORMATS:
        raise ValueError(
            f"Cannot read {path}: the extension must be one of {', '.join(FORMATS)}"
        )
    if 0 in sizes.values():
        raise ValueError(
            f"Cannot read {min(sizes, key=lambda match: sizes[match] != 0)}: it is empty"
        )

    paths = ensure_spark_readable_paths(spark, list(sizes))
    if file_format == "csv":
        return _from_csv(spark, path, paths, _CSV_DIALECT | options)
    if file_format == "parquet" or (
        file_format == "json" and options.get("multiline") == "false"
    ):
        return spark.read.options(**options).format(file_format).load(paths)
    return _from_json_objects(spark, path, paths, file_format, options)


def _from_csv(
    spark: SparkSession, path: str, paths: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read CSV files, inferring column types from all values. Spark's inference would parse `2024-03` as a timestamp.

    Spark silently drops extra fields, and reports lines with too many or too few fields as corrupt records. To tell
    them apart, each is reparsed with a sentinel field appended, which reaches a column only if fields were missing.
    """
    header = spark.read.options(**options).csv(paths).schema
    if not header.names:
        raise ValueError(f"Cannot read {path}: it has no header")
    columns = [nullify_na_values(column_named(name)) for name in header.names]
    read_schema = StructType([*header, StructField("_ragged", StringType())])
    raw_df = spark.read.options(**options).csv(
        paths, read_schema, columnNameOfCorruptRecord="_ragged"
    )

    sentinel = uuid.uuid4().hex
    separator = options.get("sep", options.get("delimiter", ","))
    line_with_sentinel = F.concat(
        F.rtrim("_ragged", F.lit("\r\n")), F.lit(separator + sentinel)
    )
    reparsed = F.from_csv(
        line_with_sentinel, header.toDDL(), {**options, "mode": "PERMISSIVE"}
    )
    has_extra_fields = F.isnotnull("_ragged") & ~reparsed.cast("string").contains(
        sentinel
    )

    kinds = {
        f"kind_{index}": infer_text_kind(column) for index, column in enumerate(columns)
    }
    profile_df = raw_df.select(
        has_extra_fields.alias("is_long"),
        *(kind.alias(name) for name, kind in kinds.items()),
    )
    n_long_lines, *inferred = profile_df.agg(
        F.count_if("is_long"), *map(common_kind, map(F.col, kinds))
    ).first()
    if n_long_lines:
        raise ValueError(
            f"Cannot read {path}: {n_long_lines} lines have more fields than the header"
        )
    typed_columns = [
        parse_text(column, "str" if kind == "empty" else kind)
        for column, kind in zip(columns, inferred)
    ]
    return raw_df.select(typed_columns).toDF(*header.names)


def _from_json_objects(
    spark: SparkSession,
    path: str,
    paths: list[str],
    file_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    unknown = options.keys() - (
        {"encoding", "multiline"} if file_format == "json" else set()
    )
    if unknown:
        raise ValueError(
            f"Cannot read {path}: the options {sorted(unknown)} do not apply to whole {file_format} files"
        )
    files = from_binary_files(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    if "encoding" in options:
        files = files.withColumn(
            "content", F.decode("content", options["encoding"]).cast("binary")
        )
    members_df = stage(READERS[file_format].read_members(files))
    if files.isEmpty() or not members_df.where(F.isnotnull("problem")).isEmpty():
        raise ValueError(
            f"Cannot read {path}: it is not a complete {file_format} table"
        )
    return members.to_inferred_table(members_df)


def _from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame, dropping its index. Mixed-type columns become variants to keep each cell's type."""
    arrays, columns = {}, []
    for label, series in pdf.items():
        name = str(label)
        column = column_named(name)
        if series.dtype == object and series.dropna().map(type).nunique() > 1:
            arrays[name] = pa.array(
                map(_encode_mixed_cell, series, series.isna()), _MIXED_CELL_TYPE
            )
            fallbacks = (column[field].cast("variant") for field in ("float", "bytes"))
            column = F.coalesce(F.try_parse_json(column["json"]), *fallbacks)
        else:
            array = pa.array(series, from_pandas=True)
            arrays[name] = (
                array.cast(pa.string()) if pa.types.is_null(array.type) else array
            )
        columns.append(column.alias(name))
    return spark.createDataFrame(pa.table(arrays)).select(columns)


def _encode_mixed_cell(cell: Any, is_missing: bool) -> dict[str, Any] | None:
    """Encode a cell as JSON. Bytes and floats use separate fields because JSON cannot represent bytes or infinity."""
    if is_missing:
        return None
    if isinstance(cell, (float, bytes)):
        return {"bytes" if isinstance(cell, bytes) else "float": cell}
    return {
        "json": json.dumps(
            cell,
            default=lambda obj: obj.tolist() if hasattr(obj, "tolist") else str(obj),
        )
    }
