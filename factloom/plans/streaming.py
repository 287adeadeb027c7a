"""Streaming jobs. Each reads Parquet files from the `inbox` directory if given, or backfills from a warehouse table.

When rerun with the same `output`, a job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.values import flatten_value
from factloom.operators.frames import union_all
from factloom.plans.warehouse import (
    FILING_SCHEMA,
    output_path,
    read_table,
    load_stored_model,
    table_path,
)
from factloom.streaming.inbox import backfill, process_available_files
from factloom.streaming.intake import FileIngestJob, RecordValidationJob
from factloom.streaming.job import StreamJob
from factloom.streaming.readings import (
    DailyStatsJob,
    EntityRegistrationJob,
    LatestValuesJob,
    ReadingUpsertJob,
)


def stream_ingest_files(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest incoming source files of all four formats exactly once and return the landing table."""
    job = FileIngestJob(
        spark, output_path(spark, output, "landed files"), FILING_SCHEMA
    )
    _run_stream_job(job, warehouse, "source_files", inbox)
    return job.rows().drop("row_label")


def stream_validate_records(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Route incoming records to the accepted or quarantine table and return each record's validation result."""
    job = RecordValidationJob(
        spark,
        output_path(spark, output, "routed records"),
        load_stored_model(spark, warehouse),
    )
    _run_stream_job(job, warehouse, "raw_records", inbox)
    verdict = F.coalesce(F.regexp_replace("verdict", "^record_", ""), F.lit("accepted"))
    routed_df = union_all([job.accepted(), job.quarantine()])
    return routed_df.select(
        "record_pos",
        "source_id",
        "entity_uuid",
        "attribute_uuid",
        verdict.alias("verdict"),
    )


def stream_upsert_readings(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert readings into a record table, handling redeliveries, late-arriving rows and corrections."""
    job = ReadingUpsertJob(spark, output_path(spark, output, "upserted readings"))
    _run_stream_job(job, warehouse, "source_long", inbox)
    return flatten_value(job.records(), ("float", "int", "str", "bool", "list"))


def stream_register_entities(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Register entities that appear in the stream but are missing from the stored model."""
    existing_entities_df = read_table(spark, warehouse, "model_entities")
    job = EntityRegistrationJob(
        spark, output_path(spark, output, "new entities"), existing_entities_df
    )
    _run_stream_job(job, warehouse, "source_long", inbox)
    return job.result()


def stream_latest_values(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the latest value per entity and attribute from an out-of-order stream."""
    job = LatestValuesJob(spark, output_path(spark, output, "latest values"))
    _run_stream_job(job, warehouse, "source_long", inbox)
    return job.result()


def stream_daily_stats(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Aggregate reading counts, late arrivals and value statistics per attribute and observation date."""
    job = DailyStatsJob(spark, output_path(spark, output, "daily figures"))
    _run_stream_job(job, warehouse, "source_long", inbox)
    return job.result()


def _run_stream_job(
    job: StreamJob, warehouse: str, table_name: str, inbox: str | None
) -> None:
    if inbox:
        process_available_files(
            job, inbox, read_table(job.spark, warehouse, table_name).schema
        )
    else:
        backfill(job, table_path(warehouse, table_name))
