"""Data profiling for a model: statistics per attribute, entity, category and list element.

Attributes have low cardinality, so each one is a hot key. To avoid skew, distinct counts use two-stage aggregation:
first by attribute and the counted column, which distributes evenly, and then by attribute alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.analytics.current import pivot_latest_by_entity
from factloom.analytics.series import get_yearly_values
from factloom.functions.json_text import (
    infer_marked_kind,
    starts_with_bracket,
    parse_marked_json,
    unmarked,
)
from factloom.functions.values import get_numeric_value
from factloom.model import Model
from factloom.operators.frames import column_named
from factloom.operators.medians import compute_median_bounds
from factloom.schema import SERIES_KEY
from factloom.storage import stage


def profile_attribute_stats(model: Model) -> DataFrame:
    """Return record, entity and distinct value counts, value kinds, and time and numeric ranges per attribute row."""
    coverage = (
        _aggregate_series_time_ranges(model.record)
        .groupBy("attribute_uuid")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_entities"),
            F.min("first_datetime").alias("first_datetime"),
            F.max("last_datetime").alias("last_datetime"),
        )
    )
    value_stats = (
        model.record.select("attribute_uuid", "record_value")
        .distinct()
        .groupBy("attribute_uuid", "record_value.kind")
        .agg(
            F.count("*").alias("n"),
            F.min(get_numeric_value()).alias("low"),
            F.max(get_numeric_value()).alias("high"),
        )
        .groupBy("attribute_uuid")
        .agg(
            F.sum("n").alias("n_values"),
            F.array_join(F.sort_array(F.collect_list("kind")), ",").alias("kinds"),
            F.min("low").alias("min_number"),
            F.max("high").alias("max_number"),
        )
    )
    defaults = {"n_records": 0, "n_entities": 0, "n_values": 0, "kinds": ""}
    range_cols = ("first_datetime", "last_datetime", "min_number", "max_number")
    return (
        model.attribute.join(
            coverage.join(value_stats, "attribute_uuid"), "attribute_uuid", "left"
        )
        .fillna(defaults)
        .select("attribute_pos", "attribute_name", *defaults, *range_cols)
    )


def profile_entity_stats(model: Model, stale_before: str) -> DataFrame:
    """Return the record count, attribute count and time range per entity row.

    `n_stale` counts the attributes whose latest record is earlier than `stale_before`.
    """
    coverage = (
        _aggregate_series_time_ranges(model.record)
        .groupBy("entity_uuid")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_attributes"),
            F.count_if(F.col("last_datetime") < stale_before).alias("n_stale"),
            F.min("first_datetime").alias("first_datetime"),
            F.max("last_datetime").alias("last_datetime"),
        )
    )
    profiles = model.entity.join(coverage, "entity_uuid", "left").select(
        "entity_name", *coverage.columns
    )
    return profiles.fillna(0, ["n_records", "n_attributes", "n_stale"])


def _aggregate_series_time_ranges(records: DataFrame) -> DataFrame:
    return records.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_records"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def aggregate_by_category(model: Model, measure: str, category: str) -> DataFrame:
    """Compute the count, sum and exact median of the yearly `measure`, by year and each entity's latest `category`."""
    categories = pivot_latest_by_entity(model, {category: F.col("record_value.v_str")})
    yearly_values = stage(
        get_yearly_values(model.records_of(measure))
        .join(
            categories.select("entity_uuid", column_named(category).alias("label")),
            "entity_uuid",
            "left",
        )
        .select(F.coalesce("label", F.lit("unknown")).alias("label"), "year", "value")
    )
    keys = ["label", "year"]
    totals = yearly_values.groupBy(keys).agg(
        F.count("*").alias("n_entities"), F.sum("value").alias("total")
    )
    return totals.join(
        compute_median_bounds(yearly_values, keys, "value"), keys
    ).select(
        F.col("label").alias(category),
        "year",
        "n_entities",
        F.col("total").alias(f"total_{measure}"),
        (F.col("lower_middle") / 2 + F.col("upper_middle") / 2).alias(
            f"median_{measure}"
        ),
    )


def aggregate_list_elements(records: DataFrame) -> DataFrame:
    """Count occurrences, records and entities for each attribute and each string element of its list values."""
    list_json = F.col("record_value.v_list")
    list_records = records.filter(
        (F.col("record_value.kind") == "list") & starts_with_bracket(list_json, "[")
    )
    strings = F.filter(
        parse_marked_json(list_json, "array<string>"),
        lambda x: infer_marked_kind(x) == "str",
    )
    # Prepend each record's distinct elements to its full list, so one explode counts both records and occurrences.
    return (
        list_records.select(*SERIES_KEY, F.transform(strings, unmarked).alias("uses"))
        .withColumn("held", F.array_distinct("uses"))
        .withColumn("n_held", F.size("held"))
        .select(
            *SERIES_KEY,
            "n_held",
            F.posexplode(F.concat("held", "uses")).alias("place", "element"),
        )
        .groupBy(*SERIES_KEY, "element")
        .agg(
            F.expr("count_if(place >= n_held) AS n_occurrences"),
            F.expr("count_if(place < n_held) AS n_records"),
        )
        .groupBy("attribute_uuid", "element")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_entities"),
        )
    )


def compute_cooccurrence(records: DataFrame) -> DataFrame:
    """Return each pair of attributes that co-occur on an entity, with the shared entity count and Jaccard index.

    Records are reduced to one attribute set per entity, and identical sets are collapsed into one weighted row before
    pairs are generated. A set therefore never yields more rows than the result has, regardless of its record count.
    """
    attribute_sets = (
        records.select(*SERIES_KEY)
        .distinct()
        .groupBy("entity_uuid")
        .agg(F.sort_array(F.collect_list("attribute_uuid")).alias("attributes"))
        .groupBy("attributes")
        .agg(F.count("*").alias("n_entities"))
    )
    pair_counts = stage(
        attribute_sets.select(
            "*", F.posexplode("attributes").alias("place", "attribute_a")
        )
        .withColumn(
            "attribute_b",
            F.explode(F.slice("attributes", F.col("place") + 1, F.size("attributes"))),
        )
        .groupBy("attribute_a", "attribute_b")
        .agg(F.sum("n_entities").alias("n_both"))
    )
    attribute_counts = pair_counts.filter("attribute_a = attribute_b").drop(
        "attribute_b"
    )
    return (
        pair_counts.filter("attribute_a < attribute_b")
        .join(attribute_counts.toDF("attribute_a", "n_a"), "attribute_a")
        .join(attribute_counts.toDF("attribute_b", "n_b"), "attribute_b")
        .selectExpr(
            "attribute_a",
            "attribute_b",
            "n_both",
            "n_both / (n_a + n_b - n_both) AS jaccard",
        )
    )
