"""Tests that streaming jobs are independent of arrival order and recover from a crash between write and commit."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factloom.plans.streaming import stream_upsert_readings
from factloom.sources.deliveries import from_binary_files
from factloom.storage import TableFolder, partition_of
from factloom.streaming.inbox import backfill
from factloom.streaming.intake import FileIngestJob
from factloom.streaming.readings import (
    DailyStatsJob,
    EntityRegistrationJob,
    LatestValuesJob,
    ReadingUpsertJob,
)
from factloom.streaming.tables import KeyedTable, append_batch
from tests.building import make_df, value
from tests.comparing import assert_same_rows

FEED_SCHEMA = """reading_id bigint, entity string, attribute string, observed_at timestamp_ntz, value_json string,
    received_at timestamp_ntz"""


def at(day: int, microsecond: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 10, day, 12, microsecond=microsecond)


# Synthetic feed. The correction arrives before the reading it corrects and is then redelivered.
CORRECTION = (1, "Acme", "Power", at(5), "2.5", at(20))
EARLY_BATCH = [
    CORRECTION,
    (9, "Acme", "power", at(6), "{}", at(6)),
    (8, "Known", "power", None, "1", at(6)),
]
LATE_BATCH = [
    (2, "Acme", "POWER", at(5, 1), " 1 ", at(6, 1)),
    CORRECTION,
    (3, "Acme", "power", at(1), '"7"', at(25)),
    EARLY_BATCH[1],
]


def ingest_batch(spark, job, rows) -> None:
    make_df(spark, FEED_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
        f"{job.folder}/inbox"
    )
    job.start(
        spark.readStream.schema(FEED_SCHEMA).parquet(f"{job.folder}/inbox"),
        availableNow=True,
    ).awaitTermination()


@pytest.mark.parametrize(
    "batches", [(EARLY_BATCH, LATE_BATCH), (LATE_BATCH, EARLY_BATCH)]
)
def test_upsert_keeps_latest_received_reading_regardless_of_batch_order(
    spark, tmp_path, batches
):
    for rows in batches:
        ingest_batch(spark, job := ReadingUpsertJob(spark, tmp_path), rows)
    expected = [
        ("2024-10-05 12:00:00", "Acme", "power", 1, value(2.5)),
        ("2024-10-01 12:00:00", "Acme", "power", 3, value("7")),
    ]
    assert_same_rows(job.records(), expected)
    expected_quarantine = [(9, "record_value_type"), (8, "record_key_null")]
    assert_same_rows(
        job.quarantine().select("reading_id", "verdict"), expected_quarantine
    )


def test_latest_values_are_readable_between_batches(spark, tmp_path):
    job = LatestValuesJob(spark, tmp_path)
    ingest_batch(spark, job, EARLY_BATCH)
    assert_same_rows(job.result(), [("Acme", "power", "2024-10-05 12:00:00", 1, "2.5")])
    ingest_batch(spark, job, LATE_BATCH)
    assert_same_rows(job.result(), [("Acme", "power", "2024-10-05 12:00:00", 2, " 1 ")])


def test_duplicates_across_batches_are_counted_once(spark, tmp_path):
    job = EntityRegistrationJob(
        spark, tmp_path, make_df(spark, "entity_name string", [("Known",)])
    )
    for rows in (LATE_BATCH, EARLY_BATCH):
        ingest_batch(spark, job, rows)
    assert_same_rows(
        job.result().drop("entity_uuid"), [("Acme", "2024-10-06 12:00:00", 4)]
    )


def test_crash_after_write_does_not_duplicate_output(spark, tmp_path):
    class CrashAfterWriteJob(DailyStatsJob):
        def write_batch(self, batch, batch_no):
            super().write_batch(batch, batch_no)
            raise RuntimeError("made-up crash")

    with pytest.raises(Exception, match="made-up crash"):
        ingest_batch(spark, CrashAfterWriteJob(spark, tmp_path), EARLY_BATCH)
    ingest_batch(spark, job := DailyStatsJob(spark, tmp_path), LATE_BATCH)
    assert_same_rows(
        job.result(),
        [
            ("power", "2024-10-01", 1, 1, 0, None, None, None),
            ("power", "2024-10-05", 2, 1, 2, 1.0, 2.5, 1.75),
            ("power", "2024-10-06", 1, 0, 0, None, None, None),
        ],
    )


def test_compaction_keeps_latest_row_per_key_and_skips_unchanged_partitions(
    spark, tmp_path
):
    table = KeyedTable(
        spark, tmp_path, ["key"], ["version"], F.col("key") % 2, fold_after=2
    )
    changes = [[(1, 5), (2, 1)], [(1, 4)], [(2, 2)], [(3, 1), (1, 3)]]
    for batch_no in (0, 1, 2, 2, 3):
        table.upsert(
            make_df(spark, "key int, version int", changes[batch_no]), batch_no
        )
    assert_same_rows(table.read(), [(1, 5), (2, 2), (3, 1)])
    subfolders = TableFolder(spark, tmp_path).subfolders("rows")
    assert [(int(name[:10]), partition_of(name)) for name in subfolders] == [
        (1, "0"),
        (3, "0"),
        (4, "1"),
    ]


def test_append_batch_compacts_subfolders(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    subfolder_counts = []
    for batch_no in (0, 1, 2, 2, 3, 4, 5, 6, 7):
        append_batch(
            folder,
            {"rows": spark.range(batch_no, batch_no + 1, numPartitions=1)},
            batch_no,
            fold_after=2,
        )
        subfolder_counts.append(len(folder.subfolders("rows")))
    assert subfolder_counts == [1, 1, 2, 2, 1, 2, 2, 3, 1]
    assert_same_rows(folder.read("rows"), spark.range(8))


@pytest.mark.parametrize(
    ("rows", "n_batches", "n_records"), [(EARLY_BATCH + LATE_BATCH, 3, 2), ([], 1, 0)]
)
def test_backfill_splits_single_file_into_micro_batches(
    spark, tmp_path, rows, n_batches, n_records
):
    pq.write_table(
        make_df(spark, FEED_SCHEMA, rows).toArrow(), tmp_path / "feed.parquet"
    )
    backfill(
        job := ReadingUpsertJob(spark, tmp_path / "job"), f"{tmp_path}/feed.parquet"
    )
    assert TableFolder(spark, tmp_path / "job/records").version() == n_batches
    assert job.records().count() == n_records


def test_interrupted_job_resumes_and_then_processes_only_new_files(
    spark, tmp_path, monkeypatch
):
    def write_to_inbox(rows: list[tuple]) -> None:
        make_df(spark, FEED_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            inbox
        )

    def fail_on_second_batch(job, batch, batch_no):
        if batch_no == 1:
            raise RuntimeError("made-up stop")
        write_batch(job, batch, batch_no)

    inbox = f"{tmp_path}/source_long.parquet"
    output = tmp_path / "output"
    write_batch = ReadingUpsertJob.write_batch
    write_to_inbox(EARLY_BATCH)
    write_to_inbox(LATE_BATCH)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(ReadingUpsertJob, "write_batch", fail_on_second_batch)
        stream_upsert_readings(spark, tmp_path, output)
    for _ in range(2):
        assert_same_rows(
            stream_upsert_readings(spark, tmp_path, output).select("reading_id"),
            [(1,), (3,)],
        )
        assert TableFolder(spark, output / "records").version() == 2

    write_to_inbox([(4, "Birch", "power", at(2), "1", at(3))])
    for _ in range(2):
        result_df = stream_upsert_readings(spark, tmp_path, output, inbox)
        assert_same_rows(result_df.select("reading_id"), [(1,), (3,), (4,)])
        assert TableFolder(spark, output / "records").version() == 3


def test_inbox_files_are_ingested_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = FileIngestJob(spark, tmp_path / "job", "name string")
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    for name, content in {
        "one.csv": "name\nAcme\n",
        "cut.json": '[{"name": "Bi',
    }.items():
        (inbox / name).write_text(content)
        stream_df = from_binary_files(
            spark.readStream.format("binaryFile").schema(file_schema).load(str(inbox))
        )
        job.start(stream_df, availableNow=True).awaitTermination()
    assert_same_rows(job.rows().select("file_format", "name"), [("csv", "Acme")])
    assert_same_rows(job.problems().select("problem"), [("unreadable",)])
