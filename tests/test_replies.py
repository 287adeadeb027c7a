"""Test assembling per-chunk replies into entity, attribute and record tables."""

import datetime
import json
import math
import re
import uuid
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factloom import flatten_value
from factloom.plans import chunking
from factloom.schema import KINDS, REQUIRED_COLUMNS
from factloom.sources.replies import assemble_replies
from tests.building import make_numbered_df, to_parquet_bytes
from tests.comparing import assert_same_rows, collect_rows, read_table_rows

pytestmark = pytest.mark.usefixtures("scalable_writes")

REPLY_SCHEMA = """source_id bigint, chunk_no int, status int,
    entity_file binary, attribute_file binary, record_file binary"""


def read_reply_file(reply: dict, table: str) -> tuple[tuple, list[dict]]:
    """Return the column validation result and the rows of one Parquet file in a reply."""
    try:
        arrow_table = pq.ParquetFile(
            pa.BufferReader(reply[f"{table}_file"] or b"")
        ).read()
    except (ValueError, OSError):
        return ("unreadable", None, None), []
    names = [name.lower() for name in arrow_table.column_names]
    missing = ",".join(name for name in REQUIRED_COLUMNS[table] if name not in names)
    status = (
        "ambiguous" if len(set(names)) != len(names) else "missing" if missing else "ok"
    )
    n_extra = len([name for name in names if name not in REQUIRED_COLUMNS[table]])
    return (status, missing, n_extra), arrow_table.rename_columns(names).to_pylist()


def iter_valid_chunks(warehouse: str):
    """Yield the source ID, chunk number and rows by table for each valid chunk, in order."""
    replies = sorted(
        read_table_rows(warehouse, "chunk_outputs"),
        key=itemgetter("source_id", "chunk_no", "output_id"),
    )
    failed_sources = set()
    for (source_id, chunk_no), attempts in groupby(
        replies, itemgetter("source_id", "chunk_no")
    ):
        successes = [reply for reply in attempts if reply["status"] == 200]
        if not successes:
            failed_sources.add(source_id)
        if source_id not in failed_sources:
            files = {
                table: read_reply_file(successes[0], table)
                for table in REQUIRED_COLUMNS
            }
            if all(validation[0] == "ok" for validation, _ in files.values()):
                yield source_id, chunk_no, {
                    table: rows for table, (_, rows) in files.items()
                }


def as_text(value: object) -> str | None:
    if isinstance(value, datetime.datetime) and value.microsecond:
        return str(value).rstrip("0")
    return None if value is None else str(value)


def flat_value(value: object) -> tuple:
    kind = type(value).__name__
    if value is None or (kind == "float" and math.isnan(value)):
        return (None,) * 7
    if kind == "bytes":
        value = value.hex().upper()
    if kind == "list":
        value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return (
        kind if kind in KINDS else "invalid",
        *(value if kind == column_kind else None for column_kind in KINDS),
    )


def test_validates_output_columns(spark, warehouse):
    expected = [
        (reply["output_id"], table, *read_reply_file(reply, table)[0])
        for reply in read_table_rows(warehouse, "chunk_outputs")
        if reply["status"] == 200
        for table in REQUIRED_COLUMNS
    ]
    assert_same_rows(chunking.check_output_columns(spark, warehouse), expected)


def test_assembles_records_from_valid_chunks(spark, warehouse):
    expected = [
        (
            source_id,
            chunk_no,
            row_index,
            as_text(row["datetime"]),
            row["entity_uuid"],
            row["attribute_uuid"],
        )
        + flat_value(row["record_value"])
        for source_id, chunk_no, rows_by_table in iter_valid_chunks(warehouse)
        for row_index, row in enumerate(rows_by_table["record"])
    ]
    assert_same_rows(chunking.assemble_chunk_outputs(spark, warehouse), expected)


def normalize_uuid(raw_id: str) -> str | None:
    try:
        return str(uuid.UUID(raw_id))
    except ValueError:
        return None


def iter_first_dimension_rows(warehouse: str):
    seen_ids, seen_names = set(), set()
    for source_id, chunk_no, rows_by_table in iter_valid_chunks(warehouse):
        for table in ("entity", "attribute"):
            for row in rows_by_table[table]:
                raw_id, name, description = (
                    as_text(row[column]) for column in REQUIRED_COLUMNS[table]
                )
                if raw_id is None or name is None or (table, raw_id) in seen_ids:
                    continue
                seen_ids.add((table, raw_id))
                if (table, name) not in seen_names and normalize_uuid(raw_id):
                    normalized_name = name.lower() if table == "attribute" else name
                    yield table, normalize_uuid(
                        raw_id
                    ), normalized_name, description or "", source_id, chunk_no
                seen_names.add((table, name))


def test_assembles_deduplicated_dimensions(spark, warehouse):
    assert_same_rows(
        chunking.assemble_chunk_dimensions(spark, warehouse),
        iter_first_dimension_rows(warehouse),
    )


def test_publishes_replies_as_model(spark, warehouse):
    names_by_id = defaultdict(list)
    for table, dimension_id, name, *_ in iter_first_dimension_rows(warehouse):
        names_by_id[table, dimension_id].append(name)
    records = [
        (
            (as_text(row["datetime"]), row["entity_uuid"], row["attribute_uuid"]),
            flat_value(row["record_value"]),
        )
        for _, _, rows_by_table in iter_valid_chunks(warehouse)
        for row in rows_by_table["record"]
    ]
    key_counts = Counter(
        key for key, value in records if None not in key and value[0] is not None
    )
    expected = [
        (time, entity_name, attribute_name, *value)
        for (time, entity_id, attribute_id), value in records
        if key_counts[time, entity_id, attribute_id] == 1 and value[0] in KINDS
        if re.fullmatch(r"\d{4}(-\d\d(-\d\d( \d\d:\d\d(:\d\d)?)?)?)?", time, re.ASCII)
        for entity_name in names_by_id["entity", normalize_uuid(entity_id)]
        for attribute_name in names_by_id["attribute", normalize_uuid(attribute_id)]
    ]
    assert expected
    assert_same_rows(chunking.publish_chunk_replies(spark, warehouse), expected)


def make_reply_files(times, values, **extra_columns) -> tuple[bytes, bytes, bytes]:
    key_columns = {
        "Entity_UUID": ["e"] * len(values),
        "attribute_uuid": ["a"] * len(values),
    }
    return (
        to_parquet_bytes(
            {"ENTITY_UUID": ["e"], "entity_name": [7], "entity_description": [None]}
        ),
        to_parquet_bytes(
            {
                "attribute_uuid": ["a"],
                "attribute_name": ["A"],
                "attribute_description": [""],
            }
        ),
        to_parquet_bytes(
            {"record_value": values, "datetime": times, **key_columns, **extra_columns}
        ),
    )


def test_source_stops_at_first_chunk_with_no_successful_attempt(spark):
    failure = (500, None, None, None)
    replies = [
        (1, 0, *failure),
        (1, 0, 200, *make_reply_files(["retried"], [1])),
        (1, 0, 200, *make_reply_files(["answered twice"], [1])),
        (1, 1, 200, *make_reply_files(["ambiguous"], [1], DateTime=[""])),
        (1, 1, 200, *make_reply_files(["after the first success"], [1])),
        (1, 3, 200, *make_reply_files(["after a gap"], [1])),
        (1, 5, 200, *make_reply_files(["after the stop"], [1])),
        (1, 4, *failure),
        (1, 6, *failure),
        (2, 7, 200, None, *make_reply_files(["without entities"], [1])[1:]),
    ]
    tables, skipped_df, restarts_df = assemble_replies(
        make_numbered_df(spark, "output_id", REPLY_SCHEMA, replies)
    )
    assert_same_rows(
        tables.record.select("chunk_no", "datetime"),
        [(0, "retried"), (3, "after a gap")],
    )
    assert_same_rows(
        tables.entity, [(1, 0, 0, "e", "7", None), (1, 3, 0, "e", "7", None)]
    )
    assert_same_rows(
        skipped_df, [(1, 1, "record", "ambiguous"), (2, 7, "entity", "unreadable")]
    )
    assert collect_rows(restarts_df) == [(1, 4)]


def test_normalizes_mixed_datetime_and_value_types(spark):
    timestamp = datetime.datetime(2024, 3, 10, 12, 0, 10)
    reply_files = [
        make_reply_files(
            [timestamp, timestamp.replace(microsecond=250_000)],
            pa.array([0.5, math.nan], pa.float32()),
        ),
        make_reply_files([timestamp.date(), None], [["é", None], None]),
        make_reply_files([2020], [Decimal("1.5")]),
        make_reply_files(["2020-01"], pa.array([-3], pa.int8())),
    ]
    replies_df = make_numbered_df(
        spark,
        "output_id",
        REPLY_SCHEMA,
        [(1, n, 200, *files) for n, files in enumerate(reply_files)],
    )
    assert_same_rows(
        flatten_value(
            assemble_replies(replies_df).tables.record.select(
                "datetime", "record_value"
            )
        ),
        [
            ("2024-03-10 12:00:10", *flat_value(0.5)),
            ("2024-03-10 12:00:10.25", *flat_value(None)),
            ("2024-03-10", *flat_value(["é", None])),
            (None, *flat_value(None)),
            ("2020", "invalid", None, None, None, None, None, None),
            ("2020-01", *flat_value(-3)),
        ],
    )
