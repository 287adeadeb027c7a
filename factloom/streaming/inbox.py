"""Run a streaming job on Parquet files. Every call resumes from the job's checkpoint."""

import math
import uuid

from pyspark.sql.types import StructType

from factloom.operators.frames import estimate_size_bytes
from factloom.storage import SharedPath
from factloom.streaming.job import StreamJob

_BATCH_BYTES_PER_CORE = 128 << 20
# Split even a small backfill into this many batches, so that a failure does not lose all progress.
_MIN_BACKFILL_BATCHES = 3
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def process_available_files(
    job: StreamJob,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
    file_glob: str = "*",
) -> None:
    """Stream the unprocessed files in `input_dir` through the job, in place, and block until all are processed.

    Each batch reads whole files up to `batch_bytes`, by default 128 MB per core. `file_glob` filters by file name.
    """
    options = {
        "maxBytesPerTrigger": batch_bytes or _default_batch_bytes(job),
        "maxFileAge": _MAX_FILE_AGE,
        "pathGlobFilter": file_glob,
    }
    stream = (
        job.spark.readStream.schema(schema).options(**options).parquet(str(input_dir))
    )
    job.start(stream, availableNow=True).awaitTermination()


def backfill(job: StreamJob, table_path: str) -> None:
    """Stream the Parquet table at `table_path` through the job.

    A folder is streamed in place. A stream cannot split a file across batches, so a single-file table is repartitioned
    once into the job's `inbox` folder. A new job processes one file, stops, and resumes from its checkpoint, which
    verifies early that it can be restarted. Later calls process only the files added to the input folder since.
    """
    df = job.spark.read.parquet(table_path)
    n_bytes = estimate_size_bytes(df)
    n_batches = max(
        _MIN_BACKFILL_BATCHES, math.ceil(n_bytes / _default_batch_bytes(job))
    )
    is_folder = None in SharedPath(job.spark, table_path).matches().values()
    input_dir = table_path if is_folder else f"{job.folder}/inbox"
    if not SharedPath(job.spark, input_dir).exists():
        temp_dir = f"{job.folder}/split-{uuid.uuid4().hex}"
        df.repartition(n_batches).write.parquet(temp_dir)
        SharedPath(job.spark, temp_dir).move_to(input_dir)

    batch_bytes = max(1, n_bytes // n_batches)
    if not job.has_started():
        files = (
            name
            for name in SharedPath(job.spark, input_dir).names()
            if name.endswith(".parquet")
        )
        process_available_files(
            job, input_dir, df.schema, batch_bytes, next(files, "*")
        )
    process_available_files(job, input_dir, df.schema, batch_bytes)


def _default_batch_bytes(job: StreamJob) -> int:
    return _BATCH_BYTES_PER_CORE * job.spark.sparkContext.defaultParallelism
