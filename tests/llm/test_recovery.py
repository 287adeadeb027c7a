"""Test that jobs return the same rows when shuffle output is lost mid-run."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

import corpus_pipeline
from factloom.llm import jobs
from tests.comparing import assert_same_rows, collect_rows

# Spark aborts a stage after four consecutive fetch failures, so failures are only injected every few jobs.
JOBS_PER_FAILURE = 3


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output every few jobs."""
    spark_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = spark_context.dagScheduler()
    spark_env = spark_context.env()

    def inject_failures() -> int:
        n_failures = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.005):
            if (
                job_count := scheduler.numTotalJobs()
            ) >= last_job_count + JOBS_PER_FAILURE:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                n_failures = n_failures + 1
                last_job_count = job_count
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0


def test_pipeline_packs_same_chunks_without_gaps_after_shuffle_loss(
    spark, small_warehouse
):
    chunk_columns = ["length", "doc_id", "start", "ids_crc32"]
    with losing_shuffles(spark):
        packed_rows = collect_rows(
            corpus_pipeline.run(spark, small_warehouse).select(
                "sequence_id", "offset", *chunk_columns
            )
        )
    assert_same_rows(
        [row[2:] for row in packed_rows],
        corpus_pipeline.run(spark, small_warehouse).select(chunk_columns),
    )

    sequence_lengths = {}
    for sequence_id, offset, length, *_ in sorted(packed_rows):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) <= 1024


def test_page_texts_are_unchanged_after_shuffle_loss(spark, small_warehouse):
    with losing_shuffles(spark):
        texts = collect_rows(jobs.page_texts(spark, small_warehouse))
    assert_same_rows(texts, jobs.page_texts(spark, small_warehouse))
