"""Detect values that pass validation but are outliers within their series, such as unit or sign errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.values import get_numeric_value
from factloom.operators.groups import join_aggregate
from factloom.operators.medians import compute_median_bounds
from factloom.schema import SERIES_KEY
from factloom.storage import stage

# Each value is sorted three times, and sorting needs far more memory than the compressed shuffle size suggests.
_NUMBERS_PER_TASK = 250_000


def outliers(
    records: DataFrame,
    factor: float = 10,
    min_values: int = 5,
    long_above: int = 200_000,
) -> DataFrame:
    """Return numeric values more than `factor` times the median absolute deviation (MAD) from their series median.

    Medians are exact and use the lower middle value for even counts. Series with fewer than `min_values` values or
    a MAD of zero are skipped. A series with up to `long_above` values is sorted within one task; longer series use
    a distributed sort, which gives the same result.
    """
    keys = list(SERIES_KEY)
    values = records.select(
        "record_pos", *keys, "datetime", get_numeric_value().alias("value")
    ).dropna(subset="value")
    long_series = stage(
        values.groupBy(keys)
        .count()
        .filter(F.col("count") > max(long_above, min_values))
        .drop("count")
    )
    n_partitions = max(
        values.count() // _NUMBERS_PER_TASK + 1,
        records.sparkSession.sparkContext.defaultParallelism,
    )

    if long_series.isEmpty():
        mad_df = _compute_mad_short_series(values, min_values, n_partitions)
    else:
        short_mad_df = _compute_mad_short_series(
            join_aggregate(values, long_series, keys, "left_anti"),
            min_values,
            n_partitions,
        )
        mad_df = short_mad_df.unionByName(
            _compute_mad_long_series(
                stage(join_aggregate(values, long_series, keys, "left_semi"))
            )
        )
    is_outlier = (F.col("series_mad") > 0) & (
        F.col("distance") > F.col("series_mad") * factor
    )
    return mad_df.filter(is_outlier).select(
        *values.columns, "series_median", "series_mad"
    )


def _with_absolute_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn("distance", F.abs(F.col("value") - F.col("series_median")))


def _compute_mad_short_series(
    values: DataFrame, min_values: int, n_partitions: int
) -> DataFrame:
    """Add the series median and MAD using window functions, with a single shuffle into `n_partitions` partitions."""
    series_window = Window.partitionBy(*SERIES_KEY)

    def with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        ranked = df.withColumn(
            "rank", F.row_number().over(series_window.orderBy(input_col))
        )
        middle_value = F.when(F.expr("rank = (n_values + 1) DIV 2"), F.col(input_col))
        return ranked.withColumn(output_col, F.max(middle_value).over(series_window))

    partitioned = values.repartition(n_partitions, *SERIES_KEY)
    eligible = partitioned.withColumn(
        "n_values", F.count("*").over(series_window)
    ).filter(F.col("n_values") >= min_values)
    deviations = _with_absolute_deviation(
        with_median(eligible, "value", "series_median")
    )
    return with_median(deviations, "distance", "series_mad").drop("rank", "n_values")


def _compute_mad_long_series(values: DataFrame) -> DataFrame:
    """Add the series median and MAD using distributed sorts. The median is carried through the MAD step as a key."""

    def with_median(
        df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        medians = stage(
            compute_median_bounds(df, keys, input_col).select(
                *keys, F.col("lower_middle").alias(output_col)
            )
        )
        return _with_absolute_deviation(join_aggregate(values, medians, SERIES_KEY))

    deviations = with_median(values, SERIES_KEY, "value", "series_median")
    return with_median(
        deviations, [*SERIES_KEY, "series_median"], "distance", "series_mad"
    )
