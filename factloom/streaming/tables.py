"""Keyed and append-only sink tables for streaming jobs. Both can be read between micro-batches.

Small subfolders are compacted into larger ones on write, so the number of subfolders stays bounded or grows only
logarithmically with the number of batches.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators.groups import keep_first_per_group
from factloom.storage import PARTITION_COLUMN, TableFolder, TableWrite, partition_of

COMPACTION_THRESHOLD = 8


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `order_by` values for each key.

    The partition must be derived from the keys. An upsert appends to the affected partitions and compacts only those
    that already have `fold_after` subfolders. A read deduplicates only partitions with more than one subfolder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        partition: Column,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self._stored = TableFolder(spark, folder)
        self._keys = keys
        self._newest_by = order_by
        self._partition = partition.cast("string").alias(PARTITION_COLUMN)
        self._fold_after = fold_after

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        partitions_to_compact = self._partitions_with(self._fold_after)
        if partitions_to_compact:
            partitions_to_compact &= set(
                updates_df.agg(F.collect_set(self._partition)).first()[0]
            )
        to_compact = self._stored.subfolders("rows", partitions_to_compact)
        df = self._newest(
            self._stored.read("rows", to_compact).unionByName(updates_df)
            if to_compact
            else updates_df
        )
        self._stored.commit(
            {"rows": TableWrite(df.select("*", self._partition), to_compact)}, batch_id
        )

    def read(self) -> DataFrame:
        to_merge = self._stored.subfolders("rows", self._partitions_with(2))
        compacted_df = self._stored.read(
            "rows", set(self._stored.subfolders("rows")) - set(to_merge)
        )
        return (
            compacted_df.unionByName(self._newest(self._stored.read("rows", to_merge)))
            if to_merge
            else compacted_df
        )

    def _partitions_with(self, min_subfolders: int) -> set[str]:
        counts = Counter(map(partition_of, self._stored.subfolders("rows")))
        return {
            partition for partition, count in counts.items() if count >= min_subfolders
        }

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_first_per_group(
            df, self._keys, [F.desc(name) for name in self._newest_by]
        )


def hash_partition(*keys: str, n_partitions: int = 8) -> Column:
    """Return a hash partition expression for a `KeyedTable` whose keys have no time component."""
    return F.pmod(F.hash(*keys), F.lit(n_partitions))


def append_batch(
    table_folder: TableFolder,
    tables: Mapping[str, DataFrame],
    batch_id: int,
    fold_after: int = COMPACTION_THRESHOLD,
) -> None:
    """Append a batch to append-only tables, with tiered compaction.

    Every `fold_after` subfolders of one tier are compacted into one subfolder of the next tier. After n batches
    there are O(log n) subfolders, and each row has been rewritten O(log n) times.
    """
    n_to_compact = 0
    count = table_folder.version() + 1
    while count % fold_after == 0:
        n_to_compact = n_to_compact + fold_after - 1
        count = count // fold_after
    writes = {}
    for name, df in tables.items():
        to_compact = table_folder.subfolders(name)[::-1][:n_to_compact]
        writes[name] = TableWrite(
            table_folder.read(name, to_compact).unionByName(df) if to_compact else df,
            to_compact,
        )
    table_folder.commit(writes, batch_id)
