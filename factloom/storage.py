"""Table storage for jobs: scratch space for a single run, and table folders with atomic commits.

All paths go through the Hadoop FileSystem API, so they can be on HDFS or an object store.
"""

import json
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factloom.session import run_concurrently

# DataFrames that have this column are partitioned by it on write.
PARTITION_COLUMN = "factloom_part"

# Small row groups keep a table splittable for the next step, even if a single task wrote it.
_SCRATCH_ROW_GROUP_BYTES = 16 << 20

# IDs and timestamps are stored as strings, which this codec compresses much better than the default.
HIGH_COMPRESSION_CODEC = "zstd"

# Scratch folders created in the innermost `scratch_scope`, keyed by name.
_scratch_scope_var: ContextVar[dict[str, "SharedPath"]] = ContextVar("scratch_scope")


class SharedPath:
    """A path on the cluster's file system, with operations that Spark has no public API for."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str | None = None) -> bool:
        """Return whether this path exists, or its child `name` if given."""
        return self._fs.exists(
            self._hadoop.fs.Path(self._path, name) if name else self._path
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matches(self) -> dict[str, int | None]:
        """Map this path, or its glob matches if it does not exist, to sizes in bytes. Folders map to None."""
        statuses = (
            [self._fs.getFileStatus(self._path)]
            if self.exists()
            else self._fs.globStatus(self._path) or []
        )
        return {
            status.getPath().toString(): status.getLen() if status.isFile() else None
            for status in statuses
        }

    def address(self) -> tuple[str, str]:
        """Return the file system's root URI and the absolute path within it."""
        uri = self._fs.makeQualified(self._path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}/", uri.getPath()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: str) -> None:
        """Move this file or folder to `target`, which must not already exist."""
        destination = self._hadoop.fs.Path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise OSError(f"Could not move {self._path.toString()} to {target}")

    def create_temporary(self) -> None:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def release_temporary(self) -> None:
        """Delete this folder now if `create_temporary` created it; otherwise do nothing."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, as configured by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = f"{tempfile.gettempdir()}/factloom-{uuid.uuid4().hex}"
    SharedPath(spark, temp_dir).create_temporary()
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return (
        f"{shared_folder(spark)}/factloom/{prefix.replace(' ', '-')}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that is deleted when its `scratch_scope` or the application ends."""
    path = new_folder_path(spark, "scratch")
    folder = SharedPath(spark, path)
    folder.create_temporary()
    _scratch_scope_var.get({})[path.rpartition("/")[2]] = folder
    return path


@contextmanager
def scratch_scope() -> Iterator[Callable[..., None]]:
    """Delete the tables staged inside the block on exit.

    Yields a function to call with any DataFrames that outlive the block. The tables that they read are retained.
    """
    scope_folders: dict[str, SharedPath] = {}
    parent_folders = _scratch_scope_var.get({})
    token = _scratch_scope_var.set(scope_folders)

    def retain(*dfs: DataFrame) -> None:
        referenced_names = {
            name for df in dfs for file in df.inputFiles() for name in file.split("/")
        }
        parent_folders.update(
            {
                name: scope_folders.pop(name)
                for name in referenced_names & scope_folders.keys()
            }
        )

    try:
        yield retain
    finally:
        _scratch_scope_var.reset(token)
        for folder in scope_folders.values():
            folder.release_temporary()


def frees_scratch(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete the tables that it stages, except those that its result reads."""

    @wraps(build)
    def wrapper(*args: Any, **options: Any) -> DataFrame:
        with scratch_scope() as retain:
            retain(result := build(*args, **options))
        return result

    return wrapper


def stage(rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Materialize `rows` to a scratch Parquet table and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage, supports column pruning, and gives
    the planner an actual size for choosing between a broadcast and a shuffle. `options` are passed to the writer.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    writer = rows.write.option("parquet.block.size", _SCRATCH_ROW_GROUP_BYTES).options(
        **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_dense(rows: DataFrame) -> DataFrame:
    """Stage with high compression, for tables where size matters more than write time, such as a model's records."""
    return stage(rows, compression=HIGH_COMPRESSION_CODEC)


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage and count the rows in a single job. If `condition` is given, count only the matching rows."""
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    staged_df = stage(rows.observe(observation, count.alias("n")))
    return staged_df, observation.get["n"]


class TableWrite(NamedTuple):
    """Rows to write to a table and the subfolders that they replace. `supersedes=None` overwrites the whole table."""

    rows: DataFrame
    supersedes: Collection[str] | None = ()


class TableFolder:
    """A set of named Parquet tables that are updated atomically.

    Each write goes to a new subfolder and becomes visible with the next numbered file in `_commits`, which lists the
    subfolders of each table at that version. A job that fails midway leaves the previous version readable, and a
    table can be overwritten by a query that reads it. Nothing is ever deleted, so readers of older snapshots are
    unaffected. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = SharedPath(spark, f"{self.path}/_commits")
        self._seen: dict[str, Any] = {
            "version": 0,
            "batch_no": -1,
            "tables": {},
            "properties": {},
        }

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._state()["version"]

    def properties(self) -> Mapping[str, Any]:
        """Return the key-value metadata that commits have stored alongside the tables."""
        return self._state()["properties"]

    def has(self, table: str) -> bool:
        return table in self._state()["tables"]

    def subfolders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's current subfolders, oldest first, optionally filtered to the given partitions."""
        all_subfolders = self._state()["tables"].get(table, {}).get("subfolders", [])
        return [
            subfolder
            for subfolder in all_subfolders
            if partitions is None or partition_of(subfolder) in partitions
        ]

    def read(self, table: str, subfolders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given subfolders. Later writes do not affect the result."""
        metadata = self._state()["tables"].get(table)
        if not metadata:
            raise FileNotFoundError(
                f"No table {table!r} has been written to {self.path}"
            )
        paths = (
            f"{self.path}/{name}"
            for name in (metadata["subfolders"] if subfolders is None else subfolders)
        )
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )

    def replace(
        self, tables: Mapping[str, DataFrame], batch_no: int | None = None
    ) -> "TableFolder":
        """Overwrite each named table with its DataFrame."""
        return self.commit(
            {name: TableWrite(df, None) for name, df in tables.items()}, batch_no
        )

    def append(
        self, tables: Mapping[str, DataFrame], batch_no: int | None = None
    ) -> "TableFolder":
        """Append each DataFrame to its named table. Columns missing from either side are filled with nulls."""
        return self.commit(
            {name: TableWrite(df) for name, df in tables.items()}, batch_no
        )

    def commit(
        self,
        writes: Mapping[str, TableWrite | None],
        batch_no: int | None = None,
        **properties: Any,
    ) -> "TableFolder":
        """Commit the writes atomically. A value of None drops the table.

        A replayed `batch_no` is still computed, as stateful streaming requires, but is not committed again.
        """
        state = self._state()
        folder = self._new_subfolder()
        write_tasks = {
            name: partial(self._store, folder, name, write)
            for name, write in writes.items()
            if write
        }
        tables = {
            name: table for name, table in state["tables"].items() if name not in writes
        }
        tables |= dict(
            zip(write_tasks, run_concurrently(self.spark, write_tasks.values()))
        )
        if batch_no is None or batch_no > state["batch_no"]:
            batch_no = state["batch_no"] if batch_no is None else batch_no
            self._publish(
                folder,
                tables=tables,
                batch_no=batch_no,
                properties=state["properties"] | properties,
            )
        return self

    @contextmanager
    def replacing(self, table: str) -> Iterator[str]:
        """Yield a new path for a custom writer, and commit it as the table's content if the block succeeds."""
        folder = self._new_subfolder()
        yield f"{self.path}/{folder}/{table}"
        schema = self.spark.read.parquet(f"{self.path}/{folder}/{table}").schema
        metadata = {"schema": schema.jsonValue(), "subfolders": [f"{folder}/{table}"]}
        self._publish(folder, tables=self._state()["tables"] | {table: metadata})

    def _state(self) -> dict[str, Any]:
        """Return the latest commit, using exponential and binary search to avoid listing all commits."""
        cached_version, step = self._seen["version"], 1
        while self._commits.exists(f"{cached_version + step}.json"):
            step *= 2
        if step > 1:
            candidates = range(cached_version + 1, cached_version + step)
            latest = cached_version + bisect_left(
                candidates, True, key=lambda v: not self._commits.exists(f"{v}.json")
            )
            self._seen = json.loads(
                SharedPath(
                    self.spark, f"{self.path}/_commits/{latest}.json"
                ).read_text()
            )
        return self._seen

    def _new_subfolder(self) -> str:
        return f"{self.version() + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _store(self, folder: str, table: str, write: TableWrite) -> dict[str, Any]:
        df = write.rows
        path = f"{self.path}/{folder}/{table}"
        subfolders = [f"{folder}/{table}"]
        writer = df.write.option("compression", HIGH_COMPRESSION_CODEC)
        if PARTITION_COLUMN in df.columns:
            writer.partitionBy(PARTITION_COLUMN).parquet(path)
            names = SharedPath(self.spark, path).names()
            subfolders = [
                f"{folder}/{table}/{name}"
                for name in names
                if name.startswith(f"{PARTITION_COLUMN}=")
            ]
        else:
            writer.parquet(path)
        if write.supersedes is not None and self.has(table):
            superseded = set(write.supersedes)
            subfolders = [
                name for name in self.subfolders(table) if name not in superseded
            ] + subfolders
            df = self.read(table, []).unionByName(df, allowMissingColumns=True)
        return {
            "schema": df.drop(PARTITION_COLUMN).schema.jsonValue(),
            "subfolders": subfolders,
        }

    def _publish(self, folder: str, **changes: Any) -> None:
        state = self._seen | changes | {"version": int(folder.partition("-")[0])}
        temp_file = SharedPath(self.spark, f"{self.path}/{folder}/_commit.json")
        temp_file.write_text(json.dumps(state))
        temp_file.move_to(f"{self.path}/_commits/{state['version']}.json")
        self._seen = state


def partition_of(subfolder: str) -> str:
    """Extract the `PARTITION_COLUMN` value from the subfolder path of a partitioned table."""
    return subfolder.rpartition(f"/{PARTITION_COLUMN}=")[2]
