"""Jobs that diff an incoming delivery against the stored model, merge it, and resolve entity aliases.

The warehouse is read-only. Merges modify the model in `output`, which is initialised as a copy of the stored model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.analytics.current import drop_superseded_records
from factloom.functions.values import flatten_value
from factloom.lookup import with_dimension_name
from factloom.maintenance.aliases import find_aliases, remap_entity_ids
from factloom.maintenance.comparisons import find_conflicts, diff_delivery
from factloom.maintenance.merges import merge_dimensions
from factloom.maintenance.upserts import extend_model, upsert_records
from factloom.model import Model
from factloom.operators.frames import union_all
from factloom.plans.source_kinds import load_all_sources
from factloom.plans.warehouse import (
    output_path,
    publish,
    read_table,
    read_tables,
    load_stored_model,
)
from factloom.quality.checks import get_failed_rows, passing
from factloom.quality.validation import to_quarantine_rows
from factloom.schema import DIMENSIONS, KEYS_AND_NAMES, RECORD_KEY
from factloom.storage import TableFolder


def diff_delivery_against_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count new, unchanged and restated records per source, without merging them."""
    return diff_delivery(*read_tables(spark, warehouse, "raw_records", "model_records"))


def source_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find record keys with conflicting values across sources, after normalising UUIDs."""
    return find_conflicts(read_table(spark, warehouse, "raw_records"))


def merge_model_dimensions(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Insert the delivery's new entities and attributes, and return the merged rows with their origin."""
    model_dir = _ensure_dimension_copy(spark, warehouse, output)
    merged_tables = merge_dimensions(
        spark,
        model_dir,
        *read_tables(spark, warehouse, "raw_entities", "raw_attributes")
    )
    return union_all(
        merged_tables.read(dimension.table).select(
            F.lit(dimension.table).alias("table_name"),
            F.when(F.isnull("delivered_pos"), "stored")
            .otherwise("inserted")
            .alias("origin"),
            F.coalesce("delivered_pos", dimension.pos).alias("pos"),
            F.col(dimension.uuid).alias("uuid"),
            F.col(dimension.name).alias("name"),
            F.col(dimension.description).alias("description"),
        )
        for dimension in DIMENSIONS
    )


def upsert_model_records(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming records, keeping one value per key, and return each key with the action taken."""
    upsert = upsert_records(
        spark,
        _ensure_model_copy(spark, warehouse, output),
        read_table(spark, warehouse, "raw_records"),
    )
    return flatten_value(upsert.actions().select(*RECORD_KEY, "action", "record_value"))


def extend_stored_model(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Upsert filings, readings and sites, reusing the model's IDs, and return each key with the action taken."""
    upsert = extend_model(
        spark,
        _ensure_model_copy(spark, warehouse, output),
        load_all_sources(spark, warehouse),
    )
    records = upsert.actions()
    for dimension in DIMENSIONS:
        records = with_dimension_name(
            records, upsert.model.dimension(dimension), dimension
        )
    return flatten_value(records.select(*KEYS_AND_NAMES, "action", "record_value"))


def resolve_entity_aliases(spark: SparkSession, warehouse: str) -> DataFrame:
    """Map each incoming entity ID to its survivor ID, following name and ID changes transitively."""
    return find_aliases(read_table(spark, warehouse, "raw_entities")).moves()


def repoint_alias_records(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Remap records to survivor IDs so that entity deduplication leaves no orphans, and write the result."""
    entities, records = read_tables(spark, warehouse, "raw_entities", "raw_records")
    aliases = find_aliases(entities)
    checked_records = remap_entity_ids(records, aliases)
    quarantine = to_quarantine_rows(get_failed_rows(checked_records), "record")
    tables = {
        "entity": aliases.survivors,
        "record": passing(checked_records),
        "quarantine": quarantine,
    }
    published = publish(spark, output, "re-pointed records", **tables)
    return published.read("record").select(
        *RECORD_KEY, "record_pos", "original_uuid", "n_rows"
    )


def _ensure_dimension_copy(
    spark: SparkSession, warehouse: str, output: str | None
) -> str:
    """Copy the stored dimensions to the output directory unless already present, and return its path."""
    target = TableFolder(spark, output_path(spark, output, "model"))
    if not target.has("entity"):
        model = load_stored_model(spark, warehouse)
        target.replace({"entity": model.entity, "attribute": model.attribute})
    return target.path


def _ensure_model_copy(spark: SparkSession, warehouse: str, output: str | None) -> str:
    """Copy the stored model to the output directory unless already present, and return its path.

    Stored records are deduplicated once here so that upserts can assume unique keys.
    """
    target = TableFolder(spark, output_path(spark, output, "model"))
    if not target.has("record"):
        model = load_stored_model(spark, warehouse)
        entity, attribute = (
            target.read(d.table) if target.has(d.table) else model.dimension(d)
            for d in DIMENSIONS
        )
        Model(entity, attribute, drop_superseded_records(model.record)).save(
            target.path
        )
    return target.path
