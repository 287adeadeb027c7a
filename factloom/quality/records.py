"""Row-level, uniqueness and referential integrity checks for the record table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.datetimes import is_well_formed
from factloom.functions.ids import canonical_id
from factloom.functions.values import value_is_allowed, value_is_missing
from factloom.operators.frames import with_columns_evaluated_once
from factloom.operators.groups import (
    join_aggregate,
    split_duplicate_candidates,
    with_membership_flag,
)
from factloom.quality.checks import flag_violations, passing
from factloom.schema import RECORD_KEY, SERIES_KEY, Dimension
from factloom.session import run_concurrently
from factloom.storage import stage, stage_and_count

# Rows that fail these checks are excluded from duplicate detection, so they cannot invalidate another record.
COMPLETENESS_CHECKS = ("record_key_null", "record_value_missing")
COMPLETENESS_AND_FORMAT_CHECKS = (
    *COMPLETENESS_CHECKS,
    "record_datetime_malformed",
    "record_value_type",
)

# Approximate number of ids that fit under Spark's default broadcast threshold.
_FEW_IDS = 200_000


def apply_row_checks(records: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Run the named row-level checks. `record_uuid_malformed` expects ids that are already canonicalised."""
    has_null_id = F.isnull("entity_uuid") | F.isnull("attribute_uuid")
    conditions = {
        "record_key_null": F.isnull("datetime") | has_null_id,
        "record_value_missing": value_is_missing(),
        "record_datetime_malformed": ~is_well_formed(F.col("datetime")),
        "record_uuid_malformed": has_null_id,
        "record_value_type": ~value_is_allowed(),
    }
    return flag_violations(records, {name: conditions[name] for name in checks})


def check_and_normalise_rows(records: DataFrame) -> DataFrame:
    """Run all row-level checks and canonicalise the ids (null if malformed).

    If either id changes, the raw ids are preserved in the `as_delivered` struct. No shuffle is needed, so this
    also works on streaming DataFrames.
    """
    records = with_columns_evaluated_once(
        apply_row_checks(records, COMPLETENESS_CHECKS),
        _entity=canonical_id(F.col("entity_uuid")),
        _attribute=canonical_id(F.col("attribute_uuid")),
    )
    ids_changed = ~(
        F.equal_null("_entity", "entity_uuid")
        & F.equal_null("_attribute", "attribute_uuid")
    )
    records = records.withColumns(
        {
            "as_delivered": F.when(ids_changed, F.struct(*SERIES_KEY)),
            "entity_uuid": F.col("_entity"),
            "attribute_uuid": F.col("_attribute"),
        }
    )
    remaining_checks = (
        "record_datetime_malformed",
        "record_uuid_malformed",
        "record_value_type",
    )
    return apply_row_checks(records.drop("_entity", "_attribute"), remaining_checks)


def check_records(
    records: DataFrame,
    scope: Sequence[str] = (),
    pre_dedup_checks: Sequence[str] = COMPLETENESS_CHECKS,
) -> DataFrame:
    """Run the row-level checks and flag duplicate keys. Keys are compared before normalisation."""
    return check_and_normalise_rows(
        flag_duplicate_keys(apply_row_checks(records, pre_dedup_checks), scope)
    )


def flag_duplicate_keys(checked_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Flag all passing records that share a key, even if their values are equal.

    Only duplicate candidates are compared. There are usually few of them, and the other records are not shuffled.
    """
    keys = [*scope, *RECORD_KEY]
    unique_df, candidates = split_duplicate_candidates(checked_df, keys)
    dup_keys = stage(
        passing(candidates)
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    flagged = flag_violations(
        candidates.join(dup_keys, keys, "left"),
        {"record_key_repeated": F.isnotnull("_copies")},
    )
    return flagged.select(checked_df.columns).unionByName(unique_df)


def flag_orphans(
    df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Flag records whose id is missing from its dimension, by joining to each of `dimension_dfs` in order.

    Ids must be unique within each dimension table. Nothing is written or aggregated, which suits a micro-batch.
    """
    for dimension, ids in dimension_dfs.items():
        df = join_aggregate(
            df,
            ids.select(dimension.uuid, F.lit(True).alias("_listed")),
            [dimension.uuid],
        )
        df = flag_violations(
            df, {f"orphan_{dimension.table}": F.isnull("_listed")}
        ).drop("_listed")
    return df


def flag_staged_orphans(
    staged: DataFrame,
    dimension_dfs: Mapping[Dimension, DataFrame],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Flag orphan records in a large staged table, joining only its distinct ids to dimensions of any size.

    There are usually few or no orphan ids, so the records themselves are not shuffled. If there are too many to
    broadcast, the flagged records are staged again so that the shuffle runs only once.
    """

    def find_orphan_ids(dimension: Dimension) -> tuple[DataFrame, int]:
        keys = [*scope, dimension.uuid]
        ids = with_membership_flag(
            passing(staged).select(keys).distinct(),
            dimension_dfs[dimension],
            keys,
            "_listed",
        )
        return stage_and_count(ids.filter("NOT _listed").select(keys))

    orphan_ids = run_concurrently(
        staged.sparkSession, [partial(find_orphan_ids, dim) for dim in dimension_dfs]
    )
    flagged = staged
    for dimension, (ids, n_ids) in zip(dimension_dfs, orphan_ids):
        if n_ids:
            joined = flagged.join(
                ids.withColumn("_unlisted", F.lit(True)), ids.columns, "left"
            )
            flagged = flag_violations(
                joined, {f"orphan_{dimension.table}": F.col("_unlisted")}
            ).select(staged.columns)
    return (
        stage(flagged) if any(n_ids > _FEW_IDS for _, n_ids in orphan_ids) else flagged
    )


def flag_unused(
    df: DataFrame, dimension: Dimension, records: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Flag dimension rows whose id is not referenced by any of `records`."""
    df = with_membership_flag(df, records, [*scope, dimension.uuid], "_used")
    return flag_violations(df, {f"unused_{dimension.table}": ~F.col("_used")}).drop(
        "_used"
    )
