"""Parse JSON documents that are record-oriented (an array of records) or column-oriented (`{column: {row label: value}}`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factloom.functions.json_text import starts_with_bracket, parse_marked_json
from factloom.functions.text import decode_utf8
from factloom.operators.frames import with_columns_evaluated_once
from factloom.sources import members


def read_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each row of either layout into a `row` struct."""
    return members.apply_declared_schema(read_members(files), schema)


def read_cells(files: DataFrame) -> DataFrame:
    """Return the position, kind and text of each cell in either layout."""
    return members.cells(read_members(files))


def read_members(files: DataFrame) -> DataFrame:
    """Return the `row_label` and `members` of each row in either layout, with at least one row per file."""
    text = F.col("text")
    records = F.col("records")
    columns = F.col("columns")
    documents_df = with_columns_evaluated_once(
        files.select("file_id", decode_utf8(F.col("content")).alias("text")),
        records=F.when(
            ~starts_with_bracket(text, "{"),
            parse_marked_json(text, "array<map<string,string>>"),
        ),
        columns=F.when(
            starts_with_bracket(text, "{"),
            parse_marked_json(text, "map<string,map<string,string>>"),
        ),
    )
    has_only_objects = F.forall(F.coalesce(records, F.map_values(columns)), F.isnotnull)
    validated_df = documents_df.withColumns(
        {
            "problem": F.when(has_only_objects, None).otherwise("unreadable"),
            "cells": _sort_cells_by_label(columns),
        }
    )
    rows = F.when(
        F.isnull("problem"),
        F.coalesce(_records_to_rows(records), _columns_to_rows("cells", "starts")),
    )
    return validated_df.withColumn("starts", _row_start_indices("cells")).select(
        "file_id", "problem", F.inline_outer(rows)
    )


def has_column_layout() -> Column:
    """Check whether a file's `content` starts with a JSON object. Anything else is treated as an array of records."""
    return F.coalesce(
        starts_with_bracket(decode_utf8(F.col("content")), "{"), F.lit(False)
    )


def _row_struct(label: Column, entries: Column) -> Column:
    return F.struct(label.cast("string").alias("row_label"), entries.alias("members"))


def _records_to_rows(records: Column) -> Column:
    return F.transform(
        records,
        lambda record, index: _row_struct(index, members.object_entries(record)),
    )


def _sort_cells_by_label(columns: Column) -> Column:
    """Flatten and sort a column-oriented document so that each row's cells are adjacent and in column order.

    Sorting transposes the document without a shuffle. Looking up each label would scan an entire column every time.
    """

    def extract_cells(column: Column) -> Column:
        return F.transform(
            members.object_entries(column.value),
            lambda cell: F.struct(
                cell.key.alias("label"),
                F.struct(column.key, cell.value).alias("member"),
            ),
        )

    cells = F.flatten(F.transform(members.object_entries(columns), extract_cells))
    return F.array_sort(
        cells,
        lambda a, b: F.when(a.label < b.label, -1)
        .when(a.label > b.label, 1)
        .otherwise(0),
    )


def _row_start_indices(cells: str) -> Column:
    """Return the indices in the sorted cell array at which a new row label starts."""
    starts = F.transform(
        cells,
        lambda cell, i: F.when(~cell.label.eqNullSafe(F.get(cells, i - 1).label), i),
    )
    return F.array_compact(starts)


def _columns_to_rows(cells: str, starts: str) -> Column:
    def build_row(start: Column, row_index: Column) -> Column:
        end = F.coalesce(F.get(starts, row_index + 1), F.size(cells))
        entries = F.transform(
            F.sequence(start, end - 1), lambda i: F.get(cells, i).member
        )
        return _row_struct(F.get(cells, start).label, entries)

    return F.transform(starts, build_row)
