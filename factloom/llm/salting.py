"""Salted aggregation: join group aggregates back to every row when the grouping keys may be heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.operators.groups import join_aggregate

_N_SALT_BUCKETS = 512

AggregateSpec = tuple[Callable[[Column], Column], Column]


def with_salted_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add a column for each aggregate, given as (`min`, `max` or `sum`, value), computed over the groups of `keys`.

    Rows are salted with a hash of `salt_by` and pre-aggregated, so the final aggregation sees only one row per salt
    bucket. The result is joined back on key and salt, which keeps a hot key's rows spread over many tasks throughout.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_N_SALT_BUCKETS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(F.col(name)).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return join_aggregate(salted, final_aggs, [*keys, "_salt"]).drop("_salt")
