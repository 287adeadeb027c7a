"""Transform a large source in chunks, so that the run can be interrupted at any point and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.sources.chunks import CHUNK_ROWS, export_chunks
from factloom.storage import TableFolder


class ChunkedRun:
    """A resumable run with all state in one folder: source `chunks`, staged `records` and the `done` checkpoint.

    Each batch of chunks is transformed in one Spark job. Its records and its entries in `done` are committed
    atomically, so a reader sees all of a chunk's records or none, and no chunk is transformed twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._stored = TableFolder(spark, folder)

    def load(
        self,
        source: DataFrame,
        position: str | None = None,
        chunk_rows: int = CHUNK_ROWS,
    ) -> None:
        """Split the source into chunks, unless a previous run already did."""
        if not self._stored.has("chunks"):
            with self._stored.replacing("chunks") as path:
                export_chunks(source, path, position, chunk_rows)

    def pending(self) -> range:
        """Return the numbers of the unprocessed chunks. Chunks are processed in order."""
        return range(self._count_chunks("done"), self._count_chunks("chunks"))

    def advance(
        self,
        to_records: Callable[[DataFrame], DataFrame],
        max_chunks: int | None = None,
        wave: int = 10_000,
    ) -> int:
        """Transform all pending chunks, or the next `max_chunks`, and return the number processed.

        `to_records` receives the source rows of up to `wave` chunks at a time, with their `chunk_no` and `row_no`.
        """
        pending_chunks = self.pending()[:max_chunks]
        for start in pending_chunks[::wave]:
            stop = min(start + wave, pending_chunks.stop)
            batch_df = self._stored.read("chunks").filter(
                F.col("chunk_no").between(start, stop - 1)
            )
            records_df = to_records(
                batch_df.withColumn("chunk_no", F.col("chunk_no").cast("bigint"))
            )
            checkpoint_df = self._spark.range(start, stop, numPartitions=1).toDF(
                "chunk_no"
            )
            self._stored.append({"records": records_df, "done": checkpoint_df})
        return len(pending_chunks)

    def records(self) -> DataFrame:
        """Return the staged records of all completed chunks."""
        return self._stored.read("records")

    def _count_chunks(self, table: str) -> int:
        if not self._stored.has(table):
            return 0
        return (self._stored.read(table).agg(F.max("chunk_no")).first()[0] or 0) + 1
