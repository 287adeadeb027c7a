"""Validate and assemble the replies that an external transformation returns for exported chunks.

A reply has `output_id` (its arrival order), `source_id`, `chunk_no`, an HTTP-style `status`, and three complete
Parquet files: `entity_file`, `attribute_file` and `record_file`. Replies may be late, duplicated or missing.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from factloom.operators.frames import spread
from factloom.operators.groups import join_aggregate
from factloom.quality.columns import match_columns
from factloom.schema import REQUIRED_COLUMNS, VALUE_TYPE, Tables
from factloom.sources import arrow_columns
from factloom.sources.payloads import (
    BYTES_PER_TASK,
    Columns,
    decode_payloads,
    decode_or_default,
)
from factloom.storage import stage

SUCCESS_STATUS = 200
CHUNK_KEY = ("source_id", "chunk_no")
ROW_ORDER = (*CHUNK_KEY, "row_no")

_FILE_COLUMNS = tuple(f"{table}_file" for table in Tables._fields)


class AssembledReplies(NamedTuple):
    """The union of all valid replies, with row order defined by `ROW_ORDER`, and details of the failed chunks.

    `skipped` lists each invalid file of a skipped chunk. `restarts` holds the chunk from which each incomplete
    source must be resent.
    """

    tables: Tables
    skipped: DataFrame
    restarts: DataFrame

    def for_validation(self) -> Tables:
        """Return the tables with the chunk number as `origin`, and `ROW_ORDER` as the position of dimension rows."""
        entity, attribute, record = (
            df.withColumn("origin", F.col("chunk_no")) for df in self.tables
        )
        order = F.struct(*ROW_ORDER)
        return Tables(
            entity.withColumn("entity_pos", order),
            attribute.withColumn("attribute_pos", order),
            record,
        )


def check_reply_columns(replies: DataFrame) -> DataFrame:
    """Check that each file of each successful reply is readable and has its table's required columns."""

    def decode(*contents: bytes | None) -> Iterator[Columns]:
        files = zip(Tables._fields, map(_read_file, contents))
        matches = [
            None if file is None else match_columns(file.column_names, table)
            for table, file in files
        ]
        yield {
            "table_name": pa.array(Tables._fields),
            "verdict": pa.array(
                [match.verdict if match else "unreadable" for match in matches]
            ),
            "missing_columns": pa.array(
                [match and ",".join(match.missing) for match in matches], pa.string()
            ),
            "n_extra": pa.array(
                [match and match.n_extra for match in matches], pa.int32()
            ),
        }

    schema = StructType.fromDDL(
        "table_name string, verdict string, missing_columns string, n_extra int"
    )
    return decode_payloads(
        _filter_successful_replies(replies).select("output_id", *_FILE_COLUMNS),
        ["output_id"],
        decode,
        schema,
    )


def assemble_replies(
    replies: DataFrame, tables: Sequence[str] = Tables._fields
) -> AssembledReplies:
    """Union the first successful reply of every chunk, up to each source's first chunk that never succeeded.

    Replies are selected using only their metadata columns, and each selected file is decoded once. If any file is
    invalid, its entire chunk is skipped. Rows are extracted only for `tables`; the other tables stay empty.
    """
    first_success = F.min(F.when(F.col("status") == SUCCESS_STATUS, F.col("output_id")))
    chunks = replies.groupBy(*CHUNK_KEY).agg(first_success.alias("output_id"))
    restarts = (
        chunks.filter("output_id IS NULL")
        .groupBy("source_id")
        .agg(F.min("chunk_no").alias("restart_at"))
    )
    eligible_df = join_aggregate(chunks, restarts, ["source_id"]).filter(
        "restart_at IS NULL OR chunk_no < restart_at"
    )
    selected_ids = stage(eligible_df.select("output_id"))

    payloads = (
        _filter_successful_replies(replies)
        .join(selected_ids, "output_id")
        .select(*CHUNK_KEY, *_FILE_COLUMNS)
    )
    decoded_df = stage(
        decode_payloads(
            payloads, CHUNK_KEY, partial(_decode_reply, tables), _decoded_schema()
        )
    )

    valid_df = decoded_df.filter("reason IS NULL")
    dfs = (
        valid_df.filter(F.col("table_name") == t).select(
            *ROW_ORDER, *REQUIRED_COLUMNS[t]
        )
        for t in Tables._fields
    )
    skipped_df = decoded_df.filter("reason IS NOT NULL").select(
        *CHUNK_KEY, "table_name", "reason"
    )
    return AssembledReplies(Tables(*dfs), skipped_df, restarts)


def _filter_successful_replies(replies: DataFrame) -> DataFrame:
    return spread(replies, BYTES_PER_TASK).filter(F.col("status") == SUCCESS_STATUS)


def _read_file(content: bytes | None) -> pa.Table | None:
    return (
        None
        if content is None
        else decode_or_default(partial(arrow_columns.read_parquet, content), None)
    )


def _decoded_schema() -> StructType:
    """Return the merged schema of all three tables, so that a reply can be decoded in a single pass."""
    names = dict.fromkeys(
        name for columns in REQUIRED_COLUMNS.values() for name in columns
    )
    fields = [
        StructField(name, VALUE_TYPE if name == "record_value" else StringType())
        for name in names
    ]
    return StructType(
        [
            *StructType.fromDDL("table_name string, reason string, row_no bigint"),
            *fields,
        ]
    )


def _decode_reply(tables: Sequence[str], *contents: bytes | None) -> Iterator[Columns]:
    files = dict(zip(Tables._fields, map(_read_file, contents)))
    statuses = {
        table: (
            "unreadable"
            if file is None
            else match_columns(file.column_names, table).verdict
        )
        for table, file in files.items()
    }
    errors = {table: status for table, status in statuses.items() if status != "ok"}
    if errors:
        yield {
            "table_name": pa.array(errors.keys()),
            "reason": pa.array(errors.values()),
        }
        return
    for table in tables:
        file = files[table].rename_columns(
            [name.lower() for name in files[table].column_names]
        )
        if file.num_rows:
            columns = {
                "table_name": pa.repeat(table, file.num_rows),
                "row_no": pa.array(np.arange(file.num_rows)),
            }
            for name in REQUIRED_COLUMNS[table]:
                convert = (
                    arrow_columns.as_values
                    if name == "record_value"
                    else arrow_columns.as_text
                )
                columns[name] = convert(file[name])
            yield columns
