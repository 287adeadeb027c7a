"""A self-join on the Jaccard similarity of token sets.

Identical sets are deduplicated first. MinHash LSH (Broder 1997) then generates candidate pairs, each of which is
verified exactly. Sets in oversized LSH buckets are instead partitioned by their rarest tokens (prefix filtering,
Bayardo et al. 2007), recursively while a bucket remains oversized. Prefix filtering adds no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.operators.frames import union_all, with_columns_evaluated_once
from factloom.operators.groups import join_aggregate
from factloom.storage import frees_scratch, stage, stage_and_count

# False negative rate: the probability that a pair exactly at the threshold shares no band.
# It drops quickly as similarity increases.
_MISS_CHANCE = 0.002
_SLACK = 1e-9
# Added to tokens before hashing, because zero hashes to zero and would be the minimum under every permutation.
_SEED = 0x5DEECE66D << 24


@frees_scratch
def similar_pairs(
    items: DataFrame, threshold: float, hashes_per_band: int = 8, crowded_above: int = 4
) -> DataFrame:
    """Find pairs of `items` (`item`, `tokens`) whose token sets have a Jaccard similarity of at least `threshold`.

    `item` is unique and of any orderable type, and `tokens` is an `array<bigint>`. Returns `item_a` < `item_b` and
    their exact `similarity`. Identical sets are always paired; other pairs are found with at least 99.8% probability.
    A higher `hashes_per_band` means fewer false candidates but more bands; raise it as the number of items grows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    normalised_df = items.select(
        "item", F.sort_array(F.array_distinct("tokens")).alias("tokens")
    )
    item_sets_df = stage(normalised_df).where(F.size("tokens") > 0)
    n_bands = math.ceil(
        math.log(_MISS_CHANCE) / math.log(1 - threshold**hashes_per_band)
    )
    sets = stage(
        item_sets_df.groupBy("tokens")
        .agg(F.count("*").alias("n_members"))
        .withColumns(
            {
                "size": F.size("tokens"),
                "buckets": _compute_lsh_buckets("tokens", n_bands, hashes_per_band),
            }
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    candidate_pairs_df = (
        _proposals(sets, threshold, crowded_above)
        .join(sets.selectExpr("set_id AS set_a", "tokens AS tokens_a"), "set_a")
        .join(sets.selectExpr("set_id AS set_b", "tokens AS tokens_b"), "set_b")
    )
    verified_pairs_df = (
        with_columns_evaluated_once(
            candidate_pairs_df,
            n_shared=F.size(F.array_intersect("tokens_a", "tokens_b")),
        )
        .selectExpr(
            "tokens_a",
            "tokens_b",
            "n_shared / (size(tokens_a) + size(tokens_b) - n_shared) AS similarity",
        )
        .where(F.col("similarity") >= threshold)
    )
    identical_pairs_df = sets.where("n_members > 1").selectExpr(
        "tokens AS tokens_a", "tokens AS tokens_b", "1.0D AS similarity"
    )
    return (
        verified_pairs_df.union(identical_pairs_df)
        .join(item_sets_df.toDF("one", "tokens_a"), "tokens_a")
        .join(item_sets_df.toDF("other", "tokens_b"), "tokens_b")
        .where("similarity < 1 OR one < other")
        .selectExpr(
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
            "similarity",
        )
    )


def _compute_lsh_buckets(tokens_col: str, n_bands: int, hashes_per_band: int) -> Column:
    """Compute one bucket id per band for each non-empty token set. NumPy is several times faster than array lambdas."""
    shape = (n_bands, hashes_per_band)
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, shape, dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_buckets(token_sets: pa.Array) -> pa.Array:
        sizes = token_sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        hashes = pd.util.hash_array(token_sets.flatten().to_numpy() + _SEED)
        bucket_ids = np.empty((len(sizes), n_bands), dtype=np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            bucket_ids[:, band] = np.minimum.reduceat(
                band_multipliers[:, None] * hashes, starts, axis=1
            ).sum(axis=0)
        offsets = np.arange(0, bucket_ids.size + 1, n_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, bucket_ids.view(np.int64).ravel())

    return compute_buckets(tokens_col)


def _proposals(sets: DataFrame, threshold: float, crowded_above: int) -> DataFrame:
    """Return the distinct candidate pairs (`set_a`, `set_b`) that share a bucket and can still meet the threshold."""
    bucketed_df = sets.select("set_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("n_sets"))
        .where("n_sets > 1")
    )
    bucketed_df = stage(
        join_aggregate(bucketed_df, shared_buckets_df, ["bucket"], "inner")
    )

    is_oversized = F.col("n_sets") > crowded_above
    small_buckets_df = bucketed_df.where(~is_oversized).selectExpr(
        "bucket", "set_id", "size", "size AS reach", "true AS as_smaller"
    )
    sets_to_split_df = sets.join(bucketed_df.where(is_oversized), "set_id", "left_semi")
    entries_df = union_all(
        [
            small_buckets_df,
            *_partition_by_prefix(
                _sort_tokens_by_frequency(sets_to_split_df), threshold, crowded_above
            ),
        ]
    )

    min_overlap = (F.col("size_a") + F.col("size_b")) * threshold / (
        1 + threshold
    ) - _SLACK
    return (
        entries_df.where("as_smaller")
        .selectExpr("bucket", "set_id AS set_a", "size AS size_a", "reach AS reach_a")
        .join(
            entries_df.selectExpr(
                "bucket", "set_id AS set_b", "size AS size_b", "reach AS reach_b"
            ),
            "bucket",
        )
        .where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where(F.least("reach_a", "reach_b") >= min_overlap)
        .select("set_a", "set_b")
        .distinct()
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's `tokens` by document frequency, rarest first."""
    tokens_df = sets.select("set_id", "size", F.explode("tokens").alias("token"))
    frequencies_df = join_aggregate(
        tokens_df, tokens_df.groupBy("token").count(), ["token"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    return frequencies_df.groupBy("set_id", "size").agg(sorted_tokens.alias("tokens"))


def _partition_by_prefix(
    sets: DataFrame, threshold: float, crowded_above: int
) -> Iterator[DataFrame]:
    """Partition the sets into small buckets such that every similar pair shares at least one bucket.

    A bucket represents the rarest tokens common to its members and is split on the next token. A set is emitted for
    each token at which its `reach`, the number of tokens not skipped, can still meet the threshold. The smaller set
    of a pair must share a larger fraction of its tokens, so its prefix is shorter; `as_smaller` marks those entries.
    Splitting stops when it would not reduce a bucket's pair count, which means that its members really are similar.
    """

    def required_overlap(shared_fraction: float) -> Column:
        return F.ceil(F.col("size") * shared_fraction - _SLACK)

    def extend_prefix(entries_df: DataFrame) -> DataFrame:
        prefix_tokens = F.slice(
            "tokens", 1, (F.col("reach") - required_overlap(threshold) + 1).cast("int")
        )
        max_overlap = F.col("reach") - F.col("n_passed")
        return entries_df.select(
            "*", F.posexplode(prefix_tokens).alias("n_passed", "token")
        ).select(
            F.col("bucket").alias("parent"),
            F.xxhash64("bucket", "token").alias("bucket"),
            "set_id",
            "size",
            max_overlap.alias("reach"),
            (max_overlap >= required_overlap(2 * threshold / (1 + threshold))).alias(
                "as_smaller"
            ),
            F.slice("tokens", F.col("n_passed") + 2, F.size("tokens")).alias("tokens"),
        )

    n_pairs = (F.count_if("as_smaller") * (F.count("*") - 1.0)).alias("n_pairs")
    min_required_overlap = F.min(required_overlap(threshold)).alias("least")
    entries_df = stage(
        extend_prefix(sets.withColumns({"bucket": F.lit(0), "reach": F.col("size")}))
    )
    for depth in count(1):
        bucket_stats_df = entries_df.groupBy("bucket").agg(
            n_pairs, F.count("*").alias("n"), min_required_overlap
        )
        oversized_df = bucket_stats_df.where(
            f"n > {crowded_above} AND n_pairs > 0 AND least > {depth}"
        ).select("bucket", "n_pairs")
        children_df = stage(
            extend_prefix(
                join_aggregate(entries_df, oversized_df, ["bucket"], "left_semi")
            )
        )
        child_pair_counts_df = (
            children_df.groupBy("parent", "bucket")
            .agg(n_pairs)
            .groupBy("parent")
            .agg(F.sum("n_pairs").alias("after"))
        )
        buckets_to_split_df = (
            oversized_df.join(child_pair_counts_df.toDF("bucket", "after"), "bucket")
            .where("after < n_pairs")
            .select("bucket")
        )
        buckets_to_split_df, n_to_split = stage_and_count(buckets_to_split_df)
        yield entries_df.drop("parent", "tokens").join(
            buckets_to_split_df, "bucket", "left_anti"
        )
        if not n_to_split:
            return
        entries_df = children_df.join(
            buckets_to_split_df.toDF("parent"), "parent", "left_semi"
        )
