"""Approximate aggregations using fixed-size sketches. Each takes a single pass and shuffles only the sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.datetimes import format_datetime
from factloom.functions.values import get_numeric_value

# A sketch keeps the 2^13 smallest hashes (at most 64 KB). It is exact up to that many entities, with ~1% error above.
_SKETCH_BITS = 13


def build_entity_sketches(records: DataFrame) -> DataFrame:
    """Return the record count and a theta `sketch` of entity ids for each attribute and year.

    The estimate depends only on the set of entities, not on duplicates, row order or partitioning.
    """
    return records.groupBy(
        "attribute_uuid", format_datetime(F.col("datetime"), "year").alias("period")
    ).agg(
        F.count("*").alias("n_records"),
        F.theta_sketch_agg("entity_uuid", _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_entities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct entities per attribute, by year and for `all years`. Sketches may come from multiple loads."""
    periods = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all years")))
    )
    estimate = F.greatest(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)), F.lit(1)
    )
    return periods.groupBy("attribute_uuid", "period").agg(
        F.sum("n_records").alias("n_records"), estimate.alias("approx_entities")
    )


def estimate_quantiles(
    records: DataFrame, percents: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles per attribute. Each is an observed value with a relative rank error within `rank_error`."""
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    return (
        records.select("attribute_uuid", get_numeric_value().alias("value"))
        .dropna(subset="value")
        .groupBy("attribute_uuid")
        .agg(F.count("*").alias("n_values"), quantiles.alias("values"))
        .select("*", F.posexplode("values").alias("place", "value"))
        .select(
            "attribute_uuid",
            F.get(F.lit(list(percents)), "place").alias("percent"),
            "n_values",
            "value",
        )
    )


def estimate_frequent_texts(records: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find the most frequent string values (heavy hitters) for each attribute.

    Returns every value that makes up at least `min_support` of the attribute's string records, and none below half
    that fraction. The sketch overcounts by less than 4 / `n_tracked` of the records, a tenth of `min_support`.
    """
    n_reported = math.ceil(2 / min_support)
    n_tracked = math.ceil(40 / min_support)
    top_k = F.expr(f"approx_top_k(record_value.v_str, {n_reported}, {n_tracked})")
    return (
        records.filter("record_value.kind = 'str' AND record_value.v_str IS NOT NULL")
        .groupBy("attribute_uuid")
        .agg(F.count("*").alias("n_values"), top_k.alias("top"))
        .select(
            "attribute_uuid", "n_values", F.inline("top").alias("value", "approx_count")
        )
        .filter(F.col("approx_count") >= F.col("n_values") * min_support * 0.75)
        .select("attribute_uuid", "value", "n_values", "approx_count")
    )
