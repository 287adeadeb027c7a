"""Base classes for streaming jobs, with one folder for checkpoints and output, and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factloom.session import session_settings
from factloom.storage import SharedPath
from factloom.streaming.tables import KeyedTable, hash_partition

# State is unbounded without a watermark, so keep it in RocksDB instead of on the heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that can be stopped and restarted on the same folder without losing or duplicating rows."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query on `stream`, or resume from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        The number of `state_partitions` is fixed on the first start and defaults to one per core.
        """
        state_partitions = (
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.write_batch)
        )
        with session_settings(self.spark, _STATE_SETTINGS | shuffle_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def has_started(self) -> bool:
        """Return whether the job's folder contains a checkpoint."""
        return SharedPath(self.spark, self.folder).exists("progress")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark may replay a batch after a failure."""


class AggregateJob(StreamJob):
    """A job whose `prepare` is a streaming aggregation by `keys`. Each batch upserts the groups that changed."""

    output_mode = "update"
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{self.folder}/groups", self.keys, ["batch_no"], self.partition()
        )

    def partition(self) -> Column:
        """Return the expression that derives a group's storage partition from its keys."""
        return hash_partition(*self.keys)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df) as updates_df:
            self._table.upsert(
                updates_df.withColumn("batch_no", F.lit(batch_no).cast("bigint")),
                batch_no,
            )

    def result(self) -> DataFrame:
        """Return the aggregates as of the last completed batch."""
        return self._table.read().drop("batch_no")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across the writes of one batch, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
