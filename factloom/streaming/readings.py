"""Streaming jobs for a live feed of readings.

A reading has `reading_id`, the names `entity` and `attribute`, `observed_at`, `value_json` and `received_at`. It
may be delivered twice, arrive weeks late, or correct an earlier reading under a new id.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.datetimes import format_datetime
from factloom.functions.ids import generate_uuid
from factloom.functions.json_text import infer_json_kind, parse_json_number
from factloom.functions.values import finite_or_null, value_is_allowed
from factloom.quality.checks import get_failed_rows, flag_violations, passing
from factloom.schema import ENTITY, KINDS
from factloom.session import run_concurrently
from factloom.streaming.job import AggregateJob, StreamJob, cached
from factloom.streaming.tables import KeyedTable
from factloom.transforms.mappings import LongMapping

READINGS = LongMapping(
    entity="entity",
    attribute="attribute",
    datetime="observed_at",
    value="value_json",
    value_is_json=True,
    position="reading_id",
    precision="second",
    redelivered=True,
)

_FACT_KEY = ("datetime", "entity_name", "attribute_name")


class ReadingUpsertJob(StreamJob):
    """Upsert readings, keeping the most recently received one per second, entity and attribute.

    Deduplication happens in the target table, so the stream is stateless. The table is partitioned by observation
    `period`, so a batch only touches the periods it contains. `period` must not change for an existing folder.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        partition = F.coalesce(
            format_datetime(F.col("datetime"), period), F.lit("never")
        )
        self._records = KeyedTable(
            spark,
            f"{self.folder}/records",
            _FACT_KEY,
            ["received_at", "reading_id"],
            partition,
        )
        self._quarantine = KeyedTable(
            spark,
            f"{self.folder}/quarantine",
            ["reading_id"],
            ["received_at"],
            partition,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        checks = {
            "record_value_type": ~value_is_allowed(),
            "record_key_null": F.isnull("datetime")
            | F.isnull("entity_name")
            | F.isnull("attribute_name"),
        }
        return flag_violations(
            READINGS.facts(stream, carry=["reading_id", "received_at"]).drop("origin"),
            checks,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as flagged_df:
            updates = {
                self._records: passing(flagged_df),
                self._quarantine: get_failed_rows(flagged_df),
            }
            run_concurrently(
                self.spark,
                [partial(table.upsert, df, batch_id) for table, df in updates.items()],
            )

    def records(self) -> DataFrame:
        """Return the current records, each with its `reading_id`."""
        return self._records.read().select(*_FACT_KEY, "reading_id", "record_value")

    def quarantine(self) -> DataFrame:
        """Return one row per rejected reading, with the failed check in `verdict`."""
        return self._quarantine.read()


class LatestValuesJob(AggregateJob):
    """Maintain the latest observed value per entity and attribute. The state store holds one row per key."""

    keys = ("entity_name", "attribute_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("observed_at", "received_at", "reading_id", "value_json")
        )
        return (
            stream.dropna(subset=["entity", "attribute", "observed_at"])
            .filter(infer_json_kind(F.col("value_json")).isin(*KINDS))
            .groupBy(
                F.col("entity").alias("entity_name"),
                F.lower("attribute").alias("attribute_name"),
            )
            .agg(latest.alias("latest"))
            .withColumn(
                "datetime", format_datetime(F.col("latest.observed_at"), "second")
            )
            .select(*self.keys, "datetime", "latest.reading_id", "latest.value_json")
        )


class EntityRegistrationJob(AggregateJob):
    """Register each entity that appears in the feed but not in `known` once, with a generated UUID.

    Known entities are filtered out after aggregation, because a streaming query cannot split a skewed join on an
    entity with many readings.
    """

    keys = ("entity_name",)

    def __init__(self, spark: SparkSession, folder: str, known: DataFrame):
        super().__init__(spark, folder)
        self._known = known.select("entity_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = stream.selectExpr(
            "reading_id", "entity AS entity_name", "received_at"
        ).dropna(subset="entity_name")
        return (
            readings.dropDuplicates(["reading_id"])
            .groupBy("entity_name")
            .agg(
                generate_uuid(ENTITY, F.col("entity_name")).alias("entity_uuid"),
                format_datetime(F.min("received_at"), "second").alias(
                    "first_received_at"
                ),
                F.count("*").alias("n_readings"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(
            batch_df.join(self._known, "entity_name", "left_anti"), batch_id
        )


class DailyStatsJob(AggregateJob):
    """Maintain reading counts, late-arrival counts and numeric statistics per attribute and observation day.

    Duplicates can arrive at any time, so deduplication uses no watermark: every reading id stays in the state store,
    distributed across all its partitions.
    """

    keys = ("attribute_name", "day")

    def partition(self) -> Column:
        return format_datetime(F.col("day"), "month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = stream.dropna(subset=["attribute", "observed_at"]).select(
            "reading_id",
            F.lower("attribute").alias("attribute_name"),
            format_datetime(F.col("observed_at"), "day").alias("day"),
            F.expr("received_at > observed_at + INTERVAL 24 HOURS").alias("is_late"),
            finite_or_null(parse_json_number(F.col("value_json"))).alias("number"),
        )
        return (
            readings.dropDuplicates(["reading_id"])
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_readings"),
                F.count_if("is_late").alias("n_late"),
                F.count("number").alias("n_numbers"),
                F.min("number").alias("min_value"),
                F.max("number").alias("max_value"),
                F.avg("number").alias("mean_value"),
            )
        )
