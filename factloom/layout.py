"""File layout for stored records, designed so that queries skip most files and upserts rewrite few.

Records are partitioned by period. Within a partition, files cover disjoint ranges of entity, attribute and time, so
Parquet statistics prune all but a few files for an entity or date range, and a high-volume entity spans many files.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from factloom.functions.datetimes import format_datetime, is_well_formed
from factloom.operators.frames import column_named
from factloom.storage import PARTITION_COLUMN

# Maximum table size, in records, for which each partition period is used.
_MAX_RECORDS_BY_PERIOD = {"year": 10**8, "month": 10**11, "day": float("inf")}

# Sort memory per record, excluding the string or binary payload of its value.
_BYTES_PER_RECORD = 270
_BYTES_PER_TASK = 128 << 20

# Above this many reduce tasks, Spark by default also buffers and spills rows on the map side of the shuffle.
# To stay within the threshold for longer, a task may sort a few times its target size.
_UNBUFFERED_TASKS = 200
_MAX_SPLITS = 3


def choose_partition_period(n_records: int) -> str:
    """Choose the period that yields partitions of a few gigabytes for a table of this size."""
    return next(
        period
        for period, max_records in _MAX_RECORDS_BY_PERIOD.items()
        if n_records <= max_records
    )


def partition(period: str) -> Column:
    """Return the partition column for records. All malformed datetimes go to a single partition."""
    datetime_str = F.col("datetime").cast("string")
    return (
        F.when(is_well_formed(datetime_str), format_datetime(datetime_str, period))
        .otherwise("malformed")
        .alias(PARTITION_COLUMN)
    )


def estimate_sort_bytes(records: DataFrame) -> Column:
    """Return an aggregate expression that estimates the memory, in bytes, needed to sort all the records."""
    lengths = (
        F.zeroifnull(F.octet_length(column_named(column.name)[field.name]))
        for column in records.schema
        if isinstance(column.dataType, StructType)
        for field in column.dataType
        if isinstance(field.dataType, (StringType, BinaryType))
    )
    return F.coalesce(
        F.sum(sum(lengths, F.lit(_BYTES_PER_RECORD).cast("bigint"))), F.lit(0)
    )


def cluster_for_write(records: DataFrame, period: str, n_bytes: int) -> DataFrame:
    """Add the partition column, then range-partition the records and sort them in write order.

    The task count scales with `n_bytes` (from `estimate_sort_bytes`), which bounds the data sorted per task. By
    default Spark would size tasks by compressed size and never exceed the session's number of shuffle partitions.
    """
    if period not in _MAX_RECORDS_BY_PERIOD:
        raise ValueError(
            f"period must be one of {list(_MAX_RECORDS_BY_PERIOD)}, not {period!r}"
        )
    sort_cols = [
        PARTITION_COLUMN,
        "entity_uuid",
        "attribute_uuid",
        "datetime",
        *({"record_pos"} & set(records.columns)),
    ]
    with_partition = records.select("*", partition(period))
    n_splits = math.ceil(n_bytes / _BYTES_PER_TASK)
    if n_splits <= 1:
        return with_partition.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        n_cores, min(n_splits, _UNBUFFERED_TASKS), math.ceil(n_splits / _MAX_SPLITS)
    )
    return with_partition.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
