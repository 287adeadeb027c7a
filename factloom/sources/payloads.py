"""Decode files stored in binary columns. Used only for formats that Spark cannot parse from a column natively."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

Columns = Mapping[str, pa.Array | pa.ChunkedArray]

# Decoding has a high cost per byte, so even a small amount of data justifies its own task.
BYTES_PER_TASK = 16 << 10

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 65_536
# Even a tiny table has tens of kilobytes of array overhead that is not included in its buffer size.
_BATCH_TABLES = 256


def decode_payloads(
    df: DataFrame,
    key_cols: Sequence[str],
    decode: Callable[..., Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Call `decode` on each row's non-key columns and return the decoded rows with the input row's `key_cols`.

    `decode` yields mappings of column names to equal-length arrays; omitted `schema` columns are null. Each task
    decodes one input row at a time, and small results are combined into larger batches.
    """
    payload_cols = [name for name in df.columns if name not in key_cols]
    output_schema = StructType([*(df.schema[key] for key in key_cols), *schema])
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for index in range(batch.num_rows):
                for decoded in decode(
                    *(batch[name][index].as_py() for name in payload_cols)
                ):
                    n_rows = len(next(iter(decoded.values())))
                    columns = {
                        **{
                            key: pa.repeat(batch[key][index], n_rows)
                            for key in key_cols
                        },
                        **decoded,
                    }
                    arrays = [
                        (
                            columns[f.name]
                            if f.name in columns
                            else pa.nulls(n_rows, f.type)
                        )
                        for f in arrow_schema
                    ]
                    yield pa.table(arrays, schema=arrow_schema)

    return df.mapInArrow(
        lambda batches: _rebatch(decode_batches(batches)), output_schema
    )


def decode_files(
    files: DataFrame, decode: Callable[[bytes], Iterable[Columns]], schema: StructType
) -> DataFrame:
    """Decode each file's `content` atomically: a corrupt file produces a single row with `problem` set to `unreadable`."""

    def safe_decode(content: bytes) -> Iterable[Columns]:
        return decode_or_default(
            lambda: list(decode(content)), [{"problem": pa.array(["unreadable"])}]
        )

    schema_with_problem = StructType([StructField("problem", StringType()), *schema])
    return decode_payloads(
        files.select("file_id", "content"),
        ["file_id"],
        safe_decode,
        schema_with_problem,
    )


def decode_or_default(decode: Callable[[], object], default: object):
    """Return the result of `decode`, or `default` if it raises.

    Parsers can raise almost any exception on corrupt input. A `MemoryError` does not imply a corrupt file, so it
    is re-raised and fails the task.
    """
    try:
        return decode()
    except MemoryError:
        raise
    except Exception:
        return default


def _rebatch(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for table in tables:
        pending.append(table)
        n_bytes += table.get_total_buffer_size()
        if n_bytes >= _BATCH_BYTES or len(pending) >= _BATCH_TABLES:
            yield from pa.concat_tables(pending).combine_chunks().to_batches(
                _BATCH_ROWS
            )
            pending, n_bytes = [], 0
    if pending:
        yield from pa.concat_tables(pending).combine_chunks().to_batches(_BATCH_ROWS)
