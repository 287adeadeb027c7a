"""Incrementally upsert records into a saved model. Cost scales with the incoming batch rather than the model.

Only partitions that the batch touches are read, and only those that change are rewritten. Everything is published
in a single commit, so a run is atomic. It is also idempotent and therefore safe to rerun.
"""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom import layout
from factloom.maintenance.merges import offset_positions
from factloom.model import Model
from factloom.operators.frames import hint_hash_join, spread, union_all
from factloom.operators.groups import (
    join_aggregate,
    split_match_candidates,
    split_duplicate_candidates,
)
from factloom.quality.checks import get_failed_rows, passing
from factloom.quality.columns import PROVENANCE_COLUMNS
from factloom.quality.records import (
    flag_duplicate_keys,
    flag_staged_orphans,
    check_and_normalise_rows,
)
from factloom.quality.validation import to_quarantine_rows
from factloom.schema import DIMENSIONS, RECORD_KEY, Dimension
from factloom.session import run_concurrently
from factloom.sources.source import Source
from factloom.storage import TableFolder, TableWrite, scratch_scope, stage, stage_dense
from factloom.transforms.build import transform


class UpsertResult(NamedTuple):
    """The updated model, and the position, key and `action` of each record that was `inserted` or `updated`."""

    model: Model
    changes: DataFrame

    def actions(self) -> DataFrame:
        """Return every record of the model with its `action`, which is `kept` if this upsert left it unchanged.

        Inserted records have the highest positions, so only updated records need a join.
        """
        first_inserted_pos = (
            self.changes.filter("action = 'inserted'")
            .agg(F.min("record_pos"))
            .first()[0]
        )
        updated_df = self.changes.filter("action = 'updated'").select(
            "record_pos", "action"
        )
        unmatched_df, candidates_df = split_match_candidates(
            self.model.record, updated_df, ["record_pos"]
        )
        flagged_df = union_all(
            [candidates_df.join(updated_df, "record_pos", "left"), unmatched_df]
        )
        default_action = F.when(
            F.col("record_pos") >= F.lit(first_inserted_pos), "inserted"
        ).otherwise("kept")
        return flagged_df.withColumn("action", F.coalesce("action", default_action))


def upsert_records(
    spark: SparkSession, folder: str, batch_df: DataFrame
) -> UpsertResult:
    """Insert new records and update restated ones, keeping the last row for each duplicate key.

    Invalid rows, rows without a value and rows with unknown ids are quarantined; they never delete a record.
    """
    stored = TableFolder(spark, folder)
    with scratch_scope():
        dimension_dfs = {
            dimension: stored.read(dimension.table) for dimension in DIMENSIONS
        }
        checked_df = flag_staged_orphans(
            stage_dense(check_and_normalise_rows(spread(batch_df))), dimension_dfs
        )
        return _apply_upsert(
            stored,
            passing(checked_df),
            to_quarantine_rows(get_failed_rows(checked_df), "record"),
            {},
        )


def extend_model(
    spark: SparkSession, folder: str, sources: Iterable[Source]
) -> UpsertResult:
    """Transform and validate the sources, then upsert them into the saved model.

    An existing name is remapped to the id of its first stored row; new names are inserted with their own ids.
    Records whose keys collide after remapping are all quarantined.
    """
    stored = TableFolder(spark, folder)
    with scratch_scope():
        batch = transform(sources)
        lookup_tasks = [
            partial(_with_stored_ids, batch.dimension(d), stored.read(d.table), d)
            for d in DIMENSIONS
        ]
        records_df, dimension_writes = batch.record, {}
        for dimension, resolved_df in zip(
            DIMENSIONS, run_concurrently(spark, lookup_tasks)
        ):
            id_mapping_df = resolved_df.filter(
                F.col("stored_id") != F.col(dimension.uuid)
            ).select(dimension.uuid, "stored_id")
            records_df = records_df.join(
                hint_hash_join(id_mapping_df), dimension.uuid, "left"
            )
            records_df = records_df.withColumn(
                dimension.uuid, F.coalesce("stored_id", dimension.uuid)
            ).drop("stored_id")
            inserts_df = resolved_df.filter(F.isnull("stored_id")).drop("stored_id")
            position = offset_positions(
                stored.read(dimension.table), inserts_df, dimension.pos
            )
            dimension_writes[dimension.table] = TableWrite(
                inserts_df.withColumn(dimension.pos, position)
            )
        checked_df = flag_duplicate_keys(
            stage_dense(records_df).withColumn("verdict", F.lit(None).cast("string"))
        )
        rejected_df = union_all(
            [
                batch.quarantine,
                to_quarantine_rows(get_failed_rows(checked_df), "record"),
            ]
        )
        return _apply_upsert(stored, passing(checked_df), rejected_df, dimension_writes)


def merge_records(stored: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return one record per key, with the `action` taken: the last incoming row, or else the last stored row.

    A single aggregation replaces two deduplications and an outer join; rows with a unique key bypass its shuffle.
    A record keeps its stored position and takes the provenance of the row that supplied its value.
    `n_stored` counts the stored rows with its key.
    """
    combined_df = union_all(
        [
            stored.withColumn("_is_new", F.lit(False)),
            valid_df.withColumn("_is_new", F.lit(True)),
        ]
    )
    payload_cols = combined_df.drop("record_pos", *RECORD_KEY, "_is_new").columns
    is_new = F.col("_is_new")
    row_struct = F.struct("record_pos", *payload_cols)
    unique_df, candidates_df = split_duplicate_candidates(combined_df, RECORD_KEY)
    latest_df = candidates_df.groupBy(*RECORD_KEY).agg(
        F.max(F.when(~is_new, row_struct)).alias("old"),
        F.max(F.when(is_new, row_struct)).alias("new"),
        F.count_if(~is_new).alias("n_stored"),
    )
    is_unchanged = F.isnotnull("old") & (
        F.isnull("new") | F.equal_null("old.record_value", "new.record_value")
    )
    merged_df = latest_df.withColumn(
        "winner", F.when(is_unchanged, F.col("old")).otherwise(F.col("new"))
    ).select(
        F.coalesce("old.record_pos", "new.record_pos").alias("record_pos"),
        *RECORD_KEY,
        *(F.col("winner")[name].alias(name) for name in payload_cols),
        F.when(is_unchanged, "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
        .alias("action"),
        "n_stored",
    )
    unique_row_cols = {
        "action": F.when(is_new, "inserted").otherwise("kept"),
        "n_stored": (~is_new).cast("bigint"),
    }
    return stage_dense(merged_df).unionByName(
        unique_df.withColumns(unique_row_cols).drop("_is_new")
    )


def _apply_upsert(
    stored: TableFolder,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    extra_writes: Mapping[str, TableWrite],
) -> UpsertResult:
    period = stored.properties()["period"]
    last_pos = stored.properties()["last_record_pos"]
    partition = layout.partition(period)
    batch_partitions, min_pos, max_pos = valid_df.agg(
        F.collect_set(partition), F.min("record_pos"), F.max("record_pos")
    ).first()
    offset = last_pos + 1 - (min_pos or 0)
    provenance_cols = [name for name in PROVENANCE_COLUMNS if name in valid_df.columns]
    position = (F.col("record_pos") + offset).alias("record_pos")
    valid_df = valid_df.select(position, *RECORD_KEY, *provenance_cols, "record_value")

    merged_df = merge_records(
        stored.read("record", stored.subfolders("record", set(batch_partitions))),
        valid_df,
    )
    changed_partitions = set(
        merged_df.filter("action != 'kept' OR n_stored > 1")
        .agg(F.collect_set(partition))
        .first()[0]
    )
    rewrite_df = merged_df.filter(partition.isin(*changed_partitions)).drop(
        "action", "n_stored"
    )
    replaced_subfolders = stored.subfolders("record", changed_partitions)
    # The union of both inputs gives an upper bound on the rewrite size without recomputing the merge.
    combined_df = union_all([stored.read("record", replaced_subfolders), valid_df])
    n_bytes = combined_df.agg(layout.estimate_sort_bytes(combined_df)).first()[0]
    writes = {
        "record": TableWrite(
            layout.cluster_for_write(rewrite_df, period, n_bytes), replaced_subfolders
        ),
        "changes": TableWrite(
            merged_df.filter("action != 'kept'").select(
                "record_pos", *RECORD_KEY, "action"
            ),
            None,
        ),
        "quarantine": TableWrite(_exclude_already_quarantined(stored, rejected_df)),
    }
    stored.commit(
        {**writes, **extra_writes},
        last_record_pos=max_pos + offset if changed_partitions else last_pos,
    )
    return UpsertResult(Model.open(stored.spark, stored.path), stored.read("changes"))


def _exclude_already_quarantined(
    stored: TableFolder, rejected_df: DataFrame
) -> DataFrame:
    if not stored.has("quarantine"):
        return rejected_df
    join_keys = rejected_df.drop("pos").columns
    quarantined_df = (
        union_all([stored.read("quarantine"), rejected_df.limit(0)])
        .select(join_keys)
        .distinct()
    )
    return join_aggregate(rejected_df, quarantined_df, join_keys, "left_anti")


def _with_stored_ids(
    delivered: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add `stored_id` to the incoming dimension: the id of the first stored row with an exact name match, if any."""
    pos_col, id_col, name_col, _ = dimension.columns
    name_lookup_df = stored.groupBy(name_col).agg(
        F.min_by(id_col, pos_col).alias("stored_id")
    )
    incoming_df = delivered.withColumn(
        name_col, F.col(name_col).cast(stored.schema[name_col].dataType)
    )
    return stage(incoming_df.join(name_lookup_df, name_col, "left"))
