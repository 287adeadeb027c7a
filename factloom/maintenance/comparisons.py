"""Dry-run reports on an incoming batch: its diff against stored records, and conflicts between its sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.analytics.current import deduplicate_records
from factloom.operators.groups import join_aggregate, prefilter_by_keys
from factloom.quality.checks import passing
from factloom.quality.records import check_and_normalise_rows
from factloom.schema import RECORD_KEY


def diff_delivery(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count each source's rows that are invalid, new, unchanged, or restate a stored value.

    Stored records are prefiltered to the batch's keys, so a small batch does not shuffle a large model.
    """
    checked_df = check_and_normalise_rows(batch_df)
    current_df = deduplicate_records(
        prefilter_by_keys(stored_df, passing(checked_df), RECORD_KEY)
    )
    outcome = (
        F.when(F.isnotnull("verdict"), "unusable")
        .when(F.isnull("stored_value"), "new")
        .when(F.equal_null("record_value", "stored_value"), "same")
        .otherwise("restated")
    )
    counts = [
        F.expr(f"sum(if(outcome = '{o}', count, 0)) AS n_{o}")
        for o in ("unusable", "new", "same", "restated")
    ]
    return (
        join_aggregate(
            checked_df,
            current_df.select(*RECORD_KEY, F.col("record_value").alias("stored_value")),
            RECORD_KEY,
        )
        .withColumn("outcome", outcome)
        .groupBy(
            "source_id",
            "outcome",
            F.expr("if(outcome = 'restated', datetime, NULL) AS restated"),
        )
        .count()
        .groupBy("source_id")
        .agg(*counts, F.min("restated").alias("oldest_restated"))
    )


def find_conflicts(batch_df: DataFrame) -> DataFrame:
    """Return the keys whose valid rows have multiple sources and multiple distinct values.

    Values are shuffled only for multi-source keys. Both counts use distinct aggregation rather than collecting
    values, so a hot key is never buffered in memory.
    """
    valid_df = passing(check_and_normalise_rows(batch_df))
    multi_source_keys = (
        valid_df.groupBy(*RECORD_KEY)
        .agg(F.expr("min(source_id) < max(source_id) AS is_shared"))
        .filter("is_shared")
    )
    return (
        prefilter_by_keys(valid_df, multi_source_keys, RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_id").alias("n_sources"),
            F.count_distinct("record_value").alias("n_values"),
            F.min_by("source_id", "record_pos").alias("first_source_id"),
            F.max_by("source_id", "record_pos").alias("last_source_id"),
        )
        .filter("n_sources > 1 AND n_values > 1")
    )
