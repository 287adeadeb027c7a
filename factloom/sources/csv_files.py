"""Parse CSV files with per-file headers into lines and fields using column expressions.

Spark's built-in reader applies one header to all files. The supported dialect is comma-delimited UTF-8; double-quoted
fields may contain commas, line breaks and doubled quotes. Blank lines are skipped and short lines are padded with
nulls. Values are never parsed as dates, so `2024-03` keeps its precision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factloom.functions.text import (
    common_kind,
    parse_text,
    infer_text_kind,
    decode_utf8,
    nullify_na_values,
)
from factloom.functions.values import get_kind_for_type
from factloom.operators.frames import with_columns_evaluated_once

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?)?+[^,\r\n]*+'
_NON_BLANK_LINE = rf"(?![ \t]*+(?:[\r\n]|\z)){_FIELD}(?:,{_FIELD})*+"


def read_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a `row` struct, or return it as `rejected_line` if it has more fields than the header."""
    text_cols = {
        f"_text_{index}": nullify_na_values(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        )
        for index, name in enumerate(schema.names)
    }
    typed_cols = [
        parse_text(F.col(name), get_kind_for_type(f.dataType)).alias(f.name)
        for name, f in zip(text_cols, schema)
    ]
    row = F.when(F.isnotnull("fields"), F.struct(*typed_cols))
    return (
        _parse_lines(files)
        .withColumns(text_cols)
        .select("file_id", "problem", "rejected_line", row.alias("row"))
    )


def read_cells(files: DataFrame) -> DataFrame:
    """Return each cell's position, kind and text, plus rejected lines. For duplicate column names, keep the first."""
    is_first = (
        F.array_position("header", F.col("column_name")) == F.col("column_no") + 1
    )
    deduped_line = F.when(F.col("column_no") == 0, F.col("rejected_line"))
    return (
        _explode_cells(files)
        .filter(F.isnull("header") | is_first)
        .withColumn("rejected_line", deduped_line)
        .drop("header")
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count its null and non-null values."""
    return (
        _explode_cells(files)
        .filter(F.isnotnull("column_no"))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            common_kind(F.col("kind")).alias("inferred_type"),
            F.count("kind").alias("n_values"),
            (F.count("row_label") - F.count("kind")).alias("n_nulls"),
        )
    )


def _explode_cells(files: DataFrame) -> DataFrame:
    """Return one row per line and header field. Header-only files still produce one row per header field."""
    return (
        _parse_lines(files)
        .select("*", F.posexplode_outer("header").alias("column_no", "column_name"))
        .withColumn("text", nullify_na_values(F.get("fields", "column_no")))
        .withColumn(
            "row_label", F.when(F.isnotnull("fields"), F.col("line_no").cast("string"))
        )
        .withColumn("kind", infer_text_kind(F.col("text")))
        .drop("fields", "line_no")
    )


def _parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line, and at least one per file, with the `header` and the line's `fields`.

    Rejected lines are ordered last, so that `line_no` is contiguous for valid lines.
    """

    def parse_line(line: Column) -> Column:
        return F.struct(line.alias("text"), _fields(line).alias("fields"))

    def fits_header(line: Column) -> Column:
        return F.size(line["fields"]) <= F.size("header")

    text = decode_utf8(F.col("content"))
    lines_df = with_columns_evaluated_once(
        files, lines=F.regexp_extract_all(text, F.lit(_NON_BLANK_LINE), 0)
    )
    body = F.transform(F.slice("lines", 2, F.size("lines")), parse_line)
    parsed_df = lines_df.select(
        "file_id", _fields(F.get("lines", 0)).alias("header"), body.alias("body")
    )
    ordered_lines = F.concat(
        F.filter("body", fits_header), F.filter("body", lambda line: ~fits_header(line))
    )
    line = F.col("line")
    return parsed_df.select(
        "file_id", "header", F.posexplode_outer(ordered_lines).alias("line_no", "line")
    ).select(
        "file_id",
        F.when(F.isnull("header"), "unreadable").alias("problem"),
        "header",
        "line_no",
        F.when(fits_header(line), line["fields"]).alias("fields"),
        F.when(~fits_header(line), line["text"]).alias("rejected_line"),
    )


def _fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED})"?', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
