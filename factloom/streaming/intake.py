"""Streaming jobs that ingest source files and validate transformed records."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factloom.model import Model
from factloom.quality.checks import get_failed_rows, passing
from factloom.quality.records import flag_orphans, check_and_normalise_rows
from factloom.schema import DIMENSIONS
from factloom.sources.deliveries import read_source_files
from factloom.storage import TableFolder, stage
from factloom.streaming.job import StreamJob, cached
from factloom.streaming.tables import append_batch


class FileIngestJob(StreamJob):
    """Ingest each incoming file (`file_id`, `file_path`, `content`) exactly once, using the declared schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        super().__init__(spark, folder)
        self._schema = schema
        self._stored = TableFolder(spark, f"{self.folder}/tables")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with ExitStack() as stack:
            result = read_source_files(
                batch_df,
                self._schema,
                hold=lambda df, *_: stack.enter_context(cached(df)),
            )
            append_batch(self._stored, result._asdict(), batch_no)

    def rows(self) -> DataFrame:
        """Return the rows of all files ingested so far."""
        return self._stored.read("rows")

    def problems(self) -> DataFrame:
        """Return the files and CSV lines that failed to load, with the reason."""
        return self._stored.read("problems")


class RecordValidationJob(StreamJob):
    """Run row-level checks and referential integrity checks against a model's dimensions on incoming records.

    Duplicate keys are handled by the downstream upsert.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._listed = {
            d: stage(model.dimension(d).select(d.uuid).distinct()) for d in DIMENSIONS
        }
        self._stored = TableFolder(spark, f"{self.folder}/tables")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(
            flag_orphans(check_and_normalise_rows(batch_df), self._listed)
        ) as checked:
            append_batch(
                self._stored,
                {"accepted": passing(checked), "quarantine": get_failed_rows(checked)},
                batch_no,
            )

    def accepted(self) -> DataFrame:
        """Return the records that passed validation, with canonical IDs."""
        return self._stored.read("accepted")

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with the failed check in `verdict`."""
        return self._stored.read("quarantine")
