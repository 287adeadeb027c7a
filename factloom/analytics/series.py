"""Time-series views of the records. A series consists of all records for one entity and attribute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.analytics.current import (
    get_current_numeric_values,
    drop_superseded_records,
)
from factloom.functions import datetimes
from factloom.model import Model
from factloom.operators.timelines import run_length_encode, join_as_of
from factloom.schema import SERIES_KEY


def build_change_history(records: DataFrame) -> DataFrame:
    """Return the intervals during which each series' value was unchanged."""
    return run_length_encode(
        drop_superseded_records(records), SERIES_KEY, "record_value"
    )


def build_period_bounds(records: DataFrame) -> DataFrame:
    """Return each distinct datetime with its precision, calendar validity, and first and last second."""
    datetime_col = F.col("datetime")
    datetime_counts = records.groupBy("datetime").agg(F.count("*").alias("n_records"))
    return datetime_counts.withColumn(
        "is_real", datetimes.is_real(datetime_col)
    ).select(
        "datetime",
        datetimes.infer_precision(datetime_col).alias("time_precision"),
        "is_real",
        F.when(F.col("is_real"), datetimes.first_second(datetime_col)).alias(
            "first_second"
        ),
        F.when(F.col("is_real"), datetimes.last_second(datetime_col)).alias(
            "last_second"
        ),
        "n_records",
    )


def aggregate_by_month(records: DataFrame) -> DataFrame:
    """Compute the monthly count, min, max, mean and closing value per numeric series, excluding yearly records."""
    datetime_col = F.col("datetime")
    has_month = datetimes.is_well_formed(datetime_col) & (
        F.length(datetime_col) >= datetimes.PRECISION_LENGTHS["month"]
    )
    return (
        get_current_numeric_values(records.filter(has_month))
        .groupBy(
            *SERIES_KEY, datetimes.format_datetime(datetime_col, "month").alias("month")
        )
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "datetime").alias("closing_value"),
        )
    )


def forward_fill_months(model: Model, attribute: str, kind: str) -> DataFrame:
    """Forward-fill monthly values of the given `kind` between each entity's first and last observation.

    `months_stale` is the number of months since the value was observed. Each window partition has at most one row
    per calendar month.
    """
    observations = (
        model.records_of(attribute)
        .withColumn("observed", datetimes.to_month_index(F.col("datetime")))
        .groupBy("entity_uuid", "observed")
        .agg(F.max_by(f"record_value.v_{kind}", "record_pos").alias("value"))
        .filter("observed IS NOT NULL AND value IS NOT NULL")
    )
    next_observed = F.lead("observed").over(
        Window.partitionBy("entity_uuid").orderBy("observed")
    )
    return (
        observations.withColumn("until", F.coalesce(next_observed - 1, "observed"))
        .withColumn("number", F.explode(F.sequence("observed", "until")))
        .select(
            "entity_uuid",
            datetimes.format_month_index(F.col("number")).alias("month"),
            F.col("value").alias(attribute),
            (F.col("number") - F.col("observed")).alias("months_stale"),
        )
    )


def get_yearly_values(records: DataFrame) -> DataFrame:
    """Return the numeric `value` per series and `year`, using only records with year precision."""
    year = datetimes.parse_year(F.col("datetime"))
    return get_current_numeric_values(records.filter(year.isNotNull())).select(
        *SERIES_KEY, year.alias("year"), "value"
    )


def compute_year_over_year(records: DataFrame) -> DataFrame:
    """Compute growth over the immediately preceding year. Each window partition has at most one row per year."""
    previous_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        get_yearly_values(records)
        .withColumn("previous_value", F.max("value").over(previous_year_window))
        .withColumn(
            "growth",
            F.try_divide(
                F.col("value") - F.col("previous_value"), F.abs("previous_value")
            ),
        )
    )


def align_attributes_as_of(
    model: Model, attribute: str, other: str, kind: str = "float"
) -> DataFrame:
    """As-of join each `attribute` record to the same entity's most recent `other` record, with no lookback limit."""
    ids = model.attribute_ids([attribute, other])
    values = model.record.withColumn("value", F.col(f"record_value.v_{kind}")).drop(
        "record_value"
    )
    left, right = (
        values.filter(F.col("attribute_uuid") == ids[name])
        for name in (attribute, other)
    )
    return join_as_of(left, right, ["entity_uuid"], ["record_pos", "value"]).select(
        "record_pos",
        "entity_uuid",
        "datetime",
        F.col("value").alias(attribute),
        F.col("match.datetime").alias(f"{other}_datetime"),
        F.col("match.value").alias(other),
    )
