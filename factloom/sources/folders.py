"""List and read every file in a source folder, including those that Spark would skip.

Spark's file sources skip empty files and names that start with `_` or `.`, and treat brackets in a name as a
glob pattern. Here, tasks list and read the files directly through Arrow's client for the same file system.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators.frames import union_all
from factloom.storage import SharedPath, scratch_folder, stage_and_count

_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 256 << 10
# Each batch returned to Spark has a fixed overhead that would dominate the cost of a single small file or folder.
_BATCH_BYTES = 4 << 20
_BATCH_ENTRIES = 10_000
_GLOB_METACHARACTERS = re.compile(r"[\\\[\]{}*?]")


def read_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under `folder`, or the single file at that path, as a delivery.

    `file_path` is relative to the folder and `file_id` is its hash. Files are opened only when their content is needed.
    """
    location = SharedPath(spark, str(folder))
    if not location.exists():
        raise FileNotFoundError(f"Nothing found at {str(folder)!r}")
    root_uri, start_path = location.address()
    is_folder = None in location.matches().values()
    base_dir = (start_path if is_folder else posixpath.dirname(start_path)).rstrip("/")

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, prefix = resolve_filesystem(root_uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for n_read, path in enumerate(batch.to_pylist(), 1):
                with filesystem.open_input_file(prefix + path) as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                    yield pa.array(contents, pa.binary())
                    contents, n_bytes = [], 0

    relative_path = F.substr("path", F.lit(len(base_dir) + 2))
    # Listed files exist, so make the column non-nullable. Spark can then evaluate `content IS NULL` without opening them.
    content = F.coalesce(F.arrow_udf(read_contents, "binary")("path"), F.lit(b""))
    columns = (
        F.xxhash64(relative_path).alias("file_id"),
        relative_path.alias("file_path"),
        content.alias("content"),
    )
    return _list_files(spark, root_uri, start_path).select(*columns)


def ensure_spark_readable_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return paths that Spark's readers resolve to exactly these files. Tasks copy any it would skip to a scratch folder."""
    skipped = {
        path: SharedPath(spark, path).address()
        for path in paths
        if _is_skipped_by_spark(path)
    }
    readable_paths = [path for path in paths if path not in skipped]
    if skipped:
        scratch_dir = scratch_folder(spark)
        copy_paths = [f"{scratch_dir}/copy-{index}" for index in range(len(skipped))]
        copy_pairs = list(
            zip(
                skipped.values(),
                (SharedPath(spark, path).address() for path in copy_paths),
            )
        )

        def copy_to_scratch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (src_root, src_path), (dst_root, dst_path) in map(
                    copy_pairs.__getitem__, batch["id"].to_pylist()
                ):
                    (src_fs, src_prefix), (dst_fs, dst_prefix) = resolve_filesystem(
                        src_root
                    ), resolve_filesystem(dst_root)
                    if (
                        src_fs.get_file_info(src_prefix + src_path).type
                        == fs.FileType.Directory
                    ):
                        dst_fs.create_dir(dst_prefix + dst_path)
                    fs.copy_files(
                        src_prefix + src_path,
                        dst_prefix + dst_path,
                        src_fs,
                        dst_fs,
                        use_threads=False,
                    )
                yield batch

        spark.range(len(copy_pairs)).mapInArrow(copy_to_scratch, "id bigint").count()
        readable_paths += copy_paths
    return [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in readable_paths]


def resolve_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a URI and the path prefix it requires, such as a bucket name."""
    filesystem, prefix = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root_uri))
    return filesystem, prefix.rstrip("/")


def _is_skipped_by_spark(path: str) -> bool:
    """Check whether Spark would skip this path. Escaping does not work for CSV, whose reader expands globs twice."""
    return (
        posixpath.basename(path)[0] in "_."
        or path.lower().endswith(".csv")
        and bool(_GLOB_METACHARACTERS.search(path))
    )


def _list_files(spark: SparkSession, root_uri: str, start_path: str) -> DataFrame:
    """Return the `path` of every file, evenly partitioned. Folders are listed breadth-first, in parallel within a level."""
    schema = pa.schema(
        {"path": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
    )

    def iter_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bool, int | None]]:
        filesystem, prefix = resolve_filesystem(root_uri)
        for batch in batches:
            for info in filesystem.get_file_info(
                [prefix + path for path in batch["path"].to_pylist()]
            ):
                for entry in (
                    [info]
                    if info.is_file
                    else filesystem.get_file_info(fs.FileSelector(info.path))
                ):
                    yield entry.path.removeprefix(
                        prefix
                    ), entry.type == fs.FileType.Directory, entry.size

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_entries(batches)
        while entry_batch := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.record_batch(list(zip(*entry_batch)), schema)

    n_cores = spark.sparkContext.defaultParallelism
    folders_df = spark.range(1, numPartitions=1).select(F.lit(start_path).alias("path"))
    n_folders = 1
    level_dfs = []
    while n_folders:
        entries_df = folders_df.mapInArrow(
            list_entries, "path string, is_folder boolean, size bigint"
        )
        entries_df, n_folders = stage_and_count(entries_df, F.col("is_folder"))
        folders_df = (
            entries_df.filter("is_folder")
            .select("path")
            .repartition(min(n_cores, n_folders + 1))
        )
        level_dfs.append(entries_df.filter("NOT is_folder"))
    files_df = union_all(level_dfs)
    n_files, n_bytes = files_df.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    # For small files, use just enough partitions to keep the cores busy. More would only produce more small output files.
    min_partitions = min(
        (n_bytes + n_files * _FILE_OPEN_COST_BYTES) // _BYTES_PER_TASK + 1, 2 * n_cores
    )
    return files_df.select("path").repartition(
        max(n_bytes // _BYTES_PER_TASK + 1, min_partitions), "path"
    )
