"""Arrow column conversions for Parquet files whose schemas are unknown until a task opens them."""

import json

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "float": pa.float64(),
    "int": pa.int64(),
    "str": pa.string(),
    "bool": pa.bool_(),
    "bytes": pa.binary(),
    "list": pa.string(),
}
_KIND_PREDICATES = {
    "float": (pa.types.is_floating,),
    "int": (pa.types.is_integer,),
    "str": (pa.types.is_string, pa.types.is_large_string, pa.types.is_string_view),
    "bool": (pa.types.is_boolean,),
    "bytes": (
        pa.types.is_binary,
        pa.types.is_large_binary,
        pa.types.is_binary_view,
        pa.types.is_fixed_size_binary,
    ),
    "list": (pa.types.is_list, pa.types.is_large_list, pa.types.is_fixed_size_list),
}


def read_parquet(content: bytes) -> pa.Table:
    """Read the entire file to detect corruption anywhere in it. Runs single-threaded to use only the task's core."""
    return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)


def infer_kind(column: pa.ChunkedArray) -> str:
    """Return the column's value kind, or `invalid` if its type is unsupported."""
    data_type = (
        column.type.value_type if pa.types.is_dictionary(column.type) else column.type
    )
    return next(
        (
            kind
            for kind, checks in _KIND_PREDICATES.items()
            if any(check(data_type) for check in checks)
        ),
        "invalid",
    )


def infer_cell_kinds(column: pa.ChunkedArray, kind: str) -> pa.ChunkedArray | pa.Array:
    """Return `kind` for each cell, or `invalid` for uint64 values that overflow int64."""
    if column.type == pa.uint64():
        return pc.if_else(pc.is_valid(cast_to_kind(column, "int")), kind, "invalid")
    return pa.repeat(kind, len(column))


def null_array(n_rows: int, kind: str) -> pa.Array:
    """Return an all-null array with the storage type for `kind`."""
    return pa.nulls(n_rows, _ARROW_TYPES[kind])


def cast_to_kind(column: pa.ChunkedArray, kind: str) -> pa.ChunkedArray | pa.Array:
    """Cast the column to the storage type for `kind`. Unsigned integers that overflow int64 become null."""
    if kind == "list":
        return as_text(column)
    if kind == "int" and column.type == pa.uint64():
        column = pc.if_else(
            pc.less(column, pa.scalar(2**63, pa.uint64())), column, None
        )
    return column.cast(_ARROW_TYPES[kind], safe=False)


def as_text(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    """Convert the column to strings. Nested values become compact JSON; timestamps drop trailing fractional zeros."""
    if pa.types.is_nested(column.type):
        encode = json.JSONEncoder(
            ensure_ascii=False, separators=(",", ":"), default=str
        ).encode
        return pa.array(
            [None if cell is None else encode(cell) for cell in column.to_pylist()],
            pa.string(),
        )
    if isinstance(column.type, pa.BaseExtensionType):
        return pa.array(
            [None if cell is None else str(cell) for cell in column.to_pylist()],
            pa.string(),
        )
    text = pc.if_else(
        pc.is_null(column, nan_is_null=True), None, column.cast(pa.string(), safe=False)
    )
    if pa.types.is_timestamp(column.type):
        return pc.replace_substring_regex(text, r"(\.[0-9]*[1-9])0+$|\.0+$", r"\1")
    return text


def as_values(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Convert the column to record values. Null and NaN become null; unsupported values only get the kind `invalid`."""
    kind, n_rows = infer_kind(column), len(column)
    fields = {
        f"v_{name}": (
            cast_to_kind(column, name) if name == kind else null_array(n_rows, name)
        )
        for name in _ARROW_TYPES
    }
    values = pa.table(
        {"kind": infer_cell_kinds(column, kind), **fields}
    ).to_struct_array()
    return pc.if_else(pc.is_null(column, nan_is_null=True), None, values)
