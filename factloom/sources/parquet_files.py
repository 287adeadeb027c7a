"""Read Parquet files with schema drift. Spark's built-in reader requires column types to match across all files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factloom.functions.values import get_kind_for_type
from factloom.sources import arrow_columns
from factloom.sources.payloads import Columns, decode_files

_CELL_SCHEMA = (
    "row_label string, column_no int, column_name string, kind string, text string"
)


def read_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Read each row into a `row` struct. Integers are cast for float columns; other type mismatches become null."""
    column_kinds = {field.name: get_kind_for_type(field.dataType) for field in schema}

    def decode(content: bytes) -> Iterator[Columns]:
        table = arrow_columns.read_parquet(content)
        if table.num_rows:
            columns = {
                name: _read_declared_column(table, name, kind)
                for name, kind in column_kinds.items()
            }
            yield {"row": pa.table(columns).to_struct_array()}

    return decode_files(files, decode, StructType().add("row", schema))


def read_cells(files: DataFrame) -> DataFrame:
    """Return each cell's position, kind and text. For duplicate column names, keep the first."""

    def decode(content: bytes) -> Iterator[Columns]:
        table = arrow_columns.read_parquet(content)
        row_labels = pa.array(range(table.num_rows), pa.int64()).cast(pa.string())
        for name in dict.fromkeys(table.column_names):
            column_no = table.column_names.index(name)
            column = table.column(column_no)
            yield {
                "row_label": row_labels,
                "column_no": pa.repeat(
                    pa.scalar(column_no, pa.int32()), table.num_rows
                ),
                "column_name": pa.repeat(name, table.num_rows),
                "kind": arrow_columns.infer_cell_kinds(column, _cell_kind(column)),
                "text": arrow_columns.as_text(column),
            }

    return decode_files(files, decode, StructType.fromDDL(_CELL_SCHEMA))


def _read_declared_column(
    table: pa.Table, name: str, kind: str
) -> pa.ChunkedArray | pa.Array:
    if name in table.column_names:
        column = table.column(table.column_names.index(name))
        actual_kind = arrow_columns.infer_kind(column)
        if actual_kind == kind or (actual_kind, kind) == ("int", "float"):
            return arrow_columns.cast_to_kind(column, kind)
    return arrow_columns.null_array(table.num_rows, kind)


def _cell_kind(column: pa.ChunkedArray) -> str:
    """Return the column's cell kind. Dates and timestamps are treated as strings, as in the other file formats."""
    if pa.types.is_date(column.type) or pa.types.is_timestamp(column.type):
        return "str"
    return (
        "decimal"
        if pa.types.is_decimal(column.type)
        else arrow_columns.infer_kind(column)
    )
