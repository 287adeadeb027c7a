"""Audit reports that explain validation failures in raw tables and expose key collisions in a stored model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.datetimes import is_well_formed
from factloom.functions.ids import canonical_id
from factloom.functions.values import value_is_missing
from factloom.model import Model
from factloom.operators.frames import union_all
from factloom.operators.groups import join_aggregate
from factloom.quality.checks import passing
from factloom.quality.dimensions import flag_nulls, flag_duplicates, check_dimension
from factloom.quality.records import (
    COMPLETENESS_CHECKS,
    apply_row_checks,
    flag_unused,
    check_records,
)
from factloom.schema import (
    ATTRIBUTE,
    DIMENSIONS,
    ENTITY,
    KINDS,
    RECORD_KEY,
    SERIES_KEY,
    Dimension,
    Tables,
)
from factloom.storage import stage


def find_null_keys(tables: Tables) -> DataFrame:
    """Return one row per null value in a non-nullable column."""
    non_null_cols = {
        "entity": (ENTITY.uuid, ENTITY.name),
        "attribute": (ATTRIBUTE.uuid, ATTRIBUTE.name),
        "record": RECORD_KEY,
    }

    def find_nulls(table: str, rows: DataFrame) -> DataFrame:
        null_col_names = F.array(
            *(F.when(F.isnull(name), name) for name in non_null_cols[table])
        )
        return rows.filter(
            " OR ".join(f"{name} IS NULL" for name in non_null_cols[table])
        ).select(
            F.lit(table).alias("table_name"),
            F.col(f"{table}_pos").alias("pos"),
            F.explode(F.array_compact(null_col_names)).alias("column_name"),
            "source_id",
        )

    return union_all(find_nulls(table, df) for table, df in tables._asdict().items())


def dropped_repeats(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension rows dropped by deduplication, with the duplicate value and the kept row's position."""
    is_duplicate_id = F.col("verdict") == f"{dimension.uuid}_repeated"
    name = F.col(dimension.name).cast("string")
    return (
        flag_duplicates(flag_nulls(rows, dimension), dimension)
        .filter(F.isnotnull("kept_pos"))
        .select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.pos).alias("pos"),
            F.when(is_duplicate_id, "uuid").otherwise("name").alias("reason"),
            F.when(is_duplicate_id, F.col(dimension.uuid))
            .otherwise(name)
            .alias("repeated_value"),
            "kept_pos",
        )
    )


def find_duplicate_record_keys(records: DataFrame) -> DataFrame:
    """Return one row per raw key shared by multiple complete records."""
    return (
        passing(apply_row_checks(records, COMPLETENESS_CHECKS))
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_id").alias("n_sources"),
            F.min("record_pos").alias("first_pos"),
            F.max("record_pos").alias("last_pos"),
        )
        .filter("n_rows > 1")
    )


def find_malformed_datetimes(records: DataFrame) -> DataFrame:
    """Return the complete records whose datetime matches none of the accepted formats."""
    complete_df = passing(apply_row_checks(records, COMPLETENESS_CHECKS))
    return complete_df.filter(~is_well_formed(F.col("datetime"))).select(
        "record_pos", "source_id", "datetime"
    )


def count_value_types(records: DataFrame) -> DataFrame:
    """Count records by source and value type, and report whether validation allows, drops or rejects each type."""
    value_type = F.when(value_is_missing(), "missing").otherwise(
        F.coalesce("record_value.kind", F.lit("unknown"))
    )
    verdict = (
        F.when(F.col("value_type") == "missing", "dropped")
        .when(F.col("value_type").isin(*KINDS), "allowed")
        .otherwise("error")
    )
    return (
        records.groupBy("source_id", value_type.alias("value_type"))
        .agg(F.count("*").alias("n_rows"), F.min("record_pos").alias("first_pos"))
        .select(
            "source_id", "value_type", verdict.alias("verdict"), "n_rows", "first_pos"
        )
    )


def count_id_variants(tables: Tables) -> DataFrame:
    """Return each distinct raw id with its canonical form and occurrence count. Each id is parsed only once."""
    raw_ids = union_all(
        [
            tables.entity.select(F.col(ENTITY.uuid).alias("raw_id")),
            tables.attribute.select(F.col(ATTRIBUTE.uuid).alias("raw_id")),
            tables.record.select(F.explode(F.array(*SERIES_KEY)).alias("raw_id")),
        ]
    )
    id_counts = raw_ids.dropna().groupBy("raw_id").agg(F.count("*").alias("n_uses"))
    return id_counts.select(
        "raw_id", canonical_id(F.col("raw_id")).alias("canonical_id"), "n_uses"
    )


def orphans(tables: Tables) -> DataFrame:
    """Return one row per cleaned record and dimension where the record's id is missing from that dimension.

    `was_delivered` is true if the id was in the raw dimension but was removed by cleaning.
    """
    records = passing(check_records(tables.record))
    lookup_results = []
    for dimension, df in zip(DIMENSIONS, (tables.entity, tables.attribute)):
        kept_col = f"{dimension.table}_is_kept"
        ids = (
            check_dimension(df, dimension)
            .groupBy(dimension.uuid)
            .agg(F.max(F.isnull("verdict")).alias(kept_col))
        )
        records = join_aggregate(records, ids, [dimension.uuid])
        lookup_results.append(
            F.struct(
                F.lit(dimension.table).alias("missing_from"),
                F.col(dimension.uuid).alias("uuid"),
                F.isnotnull(kept_col).alias("was_delivered"),
                F.coalesce(kept_col, F.lit(False)).alias("is_kept"),
            )
        )
    return (
        records.select("record_pos", "source_id", F.inline(F.array(*lookup_results)))
        .filter("NOT is_kept")
        .select("record_pos", "missing_from", "source_id", "uuid", "was_delivered")
    )


def find_unused_dimension_rows(tables: Tables) -> DataFrame:
    """Return the cleaned entities (error) and attributes (warning) that no cleaned record references."""
    grouped_by_id = passing(check_records(tables.record)).groupingSets(
        [[uuid] for uuid in SERIES_KEY], *SERIES_KEY
    )
    referenced_ids = stage(grouped_by_id.count())
    return union_all(
        flag_unused(check_dimension(df, dimension), dimension, referenced_ids)
        .filter(F.col("verdict") == f"unused_{dimension.table}")
        .select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.pos).alias("pos"),
            F.col(dimension.uuid).alias("uuid"),
            F.col(dimension.name).cast("string").alias("name"),
            F.lit(severity).alias("severity"),
        )
        for dimension, df, severity in (
            (ENTITY, tables.entity, "error"),
            (ATTRIBUTE, tables.attribute, "warning"),
        )
    )


def find_collisions(model: Model) -> DataFrame:
    """Return the duplicate ids, attribute names and record keys in a stored model.

    Collisions can occur because validation checks for duplicates before normalisation. They shadow rows in
    lookups and cause join fan-out in queries.
    """

    def find_duplicates(
        check_name: str, rows: DataFrame, key_cols: Sequence[str], pos_col: str
    ) -> DataFrame:
        return (
            rows.groupBy(*key_cols)
            .agg(
                F.min(pos_col).alias("first_pos"),
                F.count("*").alias("n_rows"),
                F.max(pos_col).alias("last_pos"),
            )
            .filter("n_rows > 1")
            .withColumns(
                {
                    "check_name": F.lit(check_name),
                    "collided": F.concat_ws("|", *key_cols),
                }
            )
            .select("check_name", "first_pos", "collided", "n_rows", "last_pos")
        )

    return union_all(
        [
            find_duplicates(ENTITY.uuid, model.entity, [ENTITY.uuid], ENTITY.pos),
            find_duplicates(
                ATTRIBUTE.uuid, model.attribute, [ATTRIBUTE.uuid], ATTRIBUTE.pos
            ),
            find_duplicates(
                ATTRIBUTE.name, model.attribute, [ATTRIBUTE.name], ATTRIBUTE.pos
            ),
            find_duplicates("record_key", model.record, RECORD_KEY, "record_pos"),
        ]
    )
