"""Current and point-in-time views of a model, in long and wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.values import get_numeric_value
from factloom.lookup import with_dimension_name
from factloom.model import Model
from factloom.operators.frames import column_named
from factloom.operators.groups import (
    join_aggregate,
    keep_first_per_group,
    split_duplicate_candidates,
    top_n_per_group,
)
from factloom.schema import ENTITY, RECORD_KEY, SERIES_KEY
from factloom.storage import stage


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the record with the highest `record_pos` for each key."""
    return keep_first_per_group(
        records, [*SERIES_KEY, "datetime"], [F.desc("record_pos")]
    )


def drop_superseded_records(records: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_records`, for a stored table about to be shuffled on different keys.

    Only duplicate candidates are compared. There are usually few of them, and the other records are not shuffled.
    """
    unique, candidates = split_duplicate_candidates(records, RECORD_KEY)
    key_stats = candidates.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("_copies"), F.max("record_pos").alias("_last_pos")
    )
    joined = join_aggregate(
        candidates, stage(key_stats.filter("_copies > 1").drop("_copies")), RECORD_KEY
    )
    return (
        joined.filter("_last_pos IS NULL OR record_pos = _last_pos")
        .drop("_last_pos")
        .unionByName(unique)
    )


def get_current_numeric_values(records: DataFrame) -> DataFrame:
    """Deduplicate by key and return each numeric `value`, dropping keys whose current record is not numeric."""
    values = records.select(
        *RECORD_KEY, "record_pos", get_numeric_value().alias("value")
    )
    return (
        values.groupBy(*RECORD_KEY)
        .agg(F.max_by("value", "record_pos").alias("value"))
        .dropna(subset="value")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest datetime and value of each series, along with its record count."""
    latest = F.max(F.struct("datetime", "record_pos", "record_value"))
    return (
        records.groupBy(*SERIES_KEY)
        .agg(latest.alias("latest"), F.count("*").alias("n_records"))
        .select(*SERIES_KEY, "latest.datetime", "n_records", "latest.record_value")
    )


def pivot_latest_by_entity(
    model: Model, value_exprs: Mapping[str, Column], before_date: str | None = None
) -> DataFrame:
    """Pivot the latest values to one row per entity id that has any of the given attributes, in a single aggregation.

    `value_exprs` maps each attribute name to an expression on `record_value`, which is evaluated on the entity's
    latest record of that attribute. `newest_datetime` is the maximum datetime among those records.
    """
    ids = model.attribute_ids(list(value_exprs))
    records = model.record.filter(F.col("attribute_uuid").isin(*ids.values()))
    if before_date is not None:
        records = records.filter(F.col("datetime") < before_date)

    def get_latest(name: str) -> Column:
        candidate = F.struct(
            "datetime", "record_pos", value_exprs[name].alias("reading")
        )
        return F.max(F.when(F.col("attribute_uuid") == ids[name], candidate))[
            "reading"
        ].alias(name)

    return records.groupBy("entity_uuid").agg(
        *map(get_latest, value_exprs), F.max("datetime").alias("newest_datetime")
    )


def build_snapshot(
    model: Model, kinds: Mapping[str, str], before_date: str | None = None
) -> DataFrame:
    """Return every entity with its latest value of each attribute in `kinds`, or null if the value's kind differs."""
    value_exprs = {
        name: F.col(f"record_value.v_{kind}") for name, kind in kinds.items()
    }
    latest = pivot_latest_by_entity(model, value_exprs, before_date)
    entities = model.entity.select("entity_name", "entity_uuid")
    return entities.join(latest, "entity_uuid", "left").select(
        "entity_name", *map(column_named, latest.columns)
    )


def build_panel(model: Model, attributes: Sequence[str]) -> DataFrame:
    """Pivot to one row per entity and exact datetime, with one numeric column per attribute and no forward fill."""
    ids = model.attribute_ids(attributes)
    records = model.record.filter(
        F.col("attribute_uuid").isin(*ids.values())
    ).withColumn("value", get_numeric_value())
    return records.groupBy("entity_uuid", "datetime").agg(
        *(
            F.max_by(
                "value", F.when(F.col("attribute_uuid") == uuid, F.col("record_pos"))
            ).alias(name)
            for name, uuid in ids.items()
        )
    )


def get_top_entities(model: Model, n: int) -> DataFrame:
    """Return the top `n` entities per attribute by latest numeric value, with the 1-based rank in `place`."""
    values = model.record.select(
        *RECORD_KEY, "record_pos", get_numeric_value().alias("value")
    ).dropna(subset="value")
    latest = keep_first_per_group(
        values, SERIES_KEY, [F.desc("datetime"), F.desc("record_pos")]
    )
    top = top_n_per_group(
        latest, ["attribute_uuid"], [F.desc("value"), "entity_uuid"], n, "place"
    )
    return with_dimension_name(top, model.entity, ENTITY).select(
        "attribute_uuid", "place", "entity_uuid", "entity_name", "datetime", "value"
    )
