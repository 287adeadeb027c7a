"""Run-length encoding and as-of joins for time series with a string `datetime` column.

Series can be heavily skewed, so no window spans all rows of a series. Windows are first partitioned by day
(fewer than 90,000 distinct valid timestamps), and only one or two rows per day are then combined across days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.datetimes import format_datetime
from factloom.operators.groups import join_aggregate


def _day(datetime_col: str) -> Column:
    return format_datetime(F.col(datetime_col), "day")


def run_length_encode(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collapse consecutive rows with equal `value_col` into runs. Expects one row per series and timestamp.

    Each run has `valid_from`, `n_records`, and `valid_to`: the start of the next run, or null for the last.
    """
    runs = df.select(
        *keys,
        F.col("datetime").alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
        F.lit(1).cast("bigint").alias("n_records"),
        value_col,
        _day("datetime").alias("_day"),
    )
    daily_runs = _merge_runs(runs, [*keys, "_day"], value_col)
    # Only a day's first and last runs can cross a day boundary. Set their day to null to merge them in one partition.
    is_interior = ~F.col("_is_first") & F.isnotnull("valid_to")
    regrouped_runs = daily_runs.withColumn("_day", F.when(is_interior, F.col("_day")))
    return _merge_runs(regrouped_runs, [*keys, "_day"], value_col).drop(
        "_day", "_is_first"
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Merge each open-ended run with the next if their values are equal; otherwise end it where the next starts."""
    ordered_window = Window.partitionBy(*keys).orderBy("valid_from")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_starts = runs.withColumns(
        {
            "_previous_value": F.lag(value_col).over(ordered_window),
            "_previous_end": F.lag("valid_to").over(ordered_window),
            "_before": F.sum("n_records").over(cumulative_window) - F.col("n_records"),
            "_total": F.sum("n_records").over(full_window),
            "_last_end": F.last("valid_to").over(full_window),
        }
    ).filter(
        (F.col("_before") == 0)
        | F.isnotnull("_previous_end")
        | ~F.equal_null("_previous_value", value_col)
    )

    run_end = F.coalesce(
        F.lead("_previous_end").over(ordered_window),
        F.lead("valid_from").over(ordered_window),
        "_last_end",
    )
    return run_starts.select(
        *keys,
        "valid_from",
        run_end.alias("valid_to"),
        (
            F.coalesce(F.lead("_before").over(ordered_window), "_total")
            - F.col("_before")
        ).alias("n_records"),
        value_col,
        (F.col("_before") == 0).alias("_is_first"),
    )


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], payload_cols: Sequence[str]
) -> DataFrame:
    """Add `match` to each left row: the latest right row with the same keys at or before its timestamp, or null.

    `match` is a struct of `datetime` and `payload_cols`. Ties on timestamp are broken by the greatest payload.
    """
    candidates = right.select(
        *keys, "datetime", F.struct("datetime", *payload_cols).alias("_offer")
    )
    timeline = (
        candidates.unionByName(left.select(*keys, "datetime"), allowMissingColumns=True)
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "datetime")))
        .groupBy(*keys, "datetime")
        .agg(F.max("_offer").alias("_offer"))
        .withColumn("_day", _day("datetime"))
    )

    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("datetime")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intraday_matches = timeline.withColumn(
        "_today", F.last("_offer", ignorenulls=True).over(intraday_window)
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_day_matches = (
        timeline.groupBy(*keys, "_day")
        .agg(F.max("_offer").alias("_closing"))
        .select(
            *keys,
            "_day",
            F.last("_closing", ignorenulls=True)
            .over(prior_days_window)
            .alias("_earlier"),
        )
    )

    matches = intraday_matches.join(prior_day_matches, [*keys, "_day"], "left").select(
        *keys, "datetime", F.coalesce("_today", "_earlier").alias("match")
    )
    return join_aggregate(left, matches, [*keys, "datetime"])
