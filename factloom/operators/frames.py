"""Small DataFrame helpers."""

import math
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.storage import stage

_MIN_SPLIT_BYTES = 4 << 20


def column_named(name: str) -> Column:
    """Return the top-level column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row.

    Predicate pushdown inlines a projection's expressions into the filter, which repeats a parse or hash for every
    reference. Filters on a generator's output cannot be pushed below it, so the columns are emitted by a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        rows.withColumn("_bundle", struct_col)
        .select("*", F.inline(F.array("_bundle")))
        .drop("_bundle")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a scan is the size of its files. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold. Does not trigger a job."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?[0-9]+)([kmgtp]?)", threshold.lower()).groups()
    return estimate_size_bytes(rows) <= int(number) * 1024 ** "bkmgtp".index(unit)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint `df`, which should have few rows per key, as the build side of a hash join, unless it can be broadcast.

    A sort-merge join would buffer all rows of a hot key in one task. With a hash join the other side is streamed
    unsorted, and each task holds only its partition of `df`.
    """
    return df if fits_broadcast(df) else df.hint("shuffle_hash")


def spread(rows: DataFrame, bytes_per_task: int = 128 << 10) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work.

    Spark gives each task at least 4 MB of input. The shuffle is added only if it more than doubles the task count.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(rows)
    n_tasks = min(n_cores, n_bytes // bytes_per_task)
    return (
        rows.repartition(n_tasks)
        if n_tasks > 2 * math.ceil(n_bytes / _MIN_SPLIT_BYTES)
        else rows
    )


def ensure_splittable(df: DataFrame, bytes_per_task: int = 256 << 10) -> DataFrame:
    """Return the stored table, or a repartitioned and staged copy if its row groups would leave most cores idle.

    A Parquet row group is read by one task, however large it is. A table with enough files triggers no job.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, estimate_size_bytes(df) // bytes_per_task)
    if 2 * len(df.inputFiles()) >= n_tasks:
        return df
    n_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df if 2 * n_nonempty_partitions >= n_tasks else stage(df.repartition(n_tasks))
    )
