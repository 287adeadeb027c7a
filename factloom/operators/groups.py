"""Skew-tolerant group operations that never send all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.operators.frames import fits_broadcast
from factloom.storage import stage, stage_and_count, stage_dense

# The Bloom filter has 2^19 to 2^22 64-bit words, depending on the key count. Each key sets three bits of one word.
_MIN_WORD_INDEX_BITS = 19
_SIEVE_WORD_BITS = 22
# At this many keys per word, the false positive rate is about 2%.
_KEYS_PER_WORD = 6
_DIGEST_BITS = 40


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark plans this as a group limit on both sides of the shuffle, so a task sends at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row of each group. `dropDuplicates` would keep an arbitrary one."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per key; null keys match, as they do in `groupBy`.

    A plain join would reuse the aggregate's shuffle, and adaptive execution cannot split a skewed key in that
    plan. Null-safe join keys give each side its own shuffle, so Spark broadcasts the aggregate if it is small at
    runtime and otherwise splits the skewed key across tasks. For the same reason, do not chain two of these
    joins on the same keys; combine the aggregates first.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_membership_flag(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that is true where the row's keys exist in `other_df`."""
    distinct_keys_df = other_df.select(*keys).distinct().withColumn(name, F.lit(True))
    return join_aggregate(df, distinct_keys_df, keys).withColumn(
        name, F.isnotnull(name)
    )


def prefilter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys exist in `other_df`, with rare false positives, to shrink the input to an exact step.

    Only 64-bit hashes of the keys are compared. They are staged, so Spark broadcasts them if they are small enough.
    """
    key_hash = F.xxhash64(*keys)
    hashes_df = stage(other_df.select(key_hash.alias("_digest")).distinct())
    return df.join(hashes_df, key_hash == F.col("_digest"), "left_semi")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with definitely unique keys and candidates, which include every row of every duplicate key.

    Only short hashes are shuffled, so exact deduplication need not shuffle the unique rows. Null keys compare equal.
    """
    hash_counts_df = df.groupBy(_digest(keys).alias("_digest")).count()
    return _split_by_bloom_filter(df, keys, hash_counts_df.filter("count > 1"))


def split_match_candidates(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys are definitely not in `other_df` and possible matches. Key types must match."""
    return _split_by_bloom_filter(
        df, keys, other_df.select(_digest(keys).alias("_digest"))
    )


def _digest(keys: Sequence[Column | str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _DIGEST_BITS)


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[Column | str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-matches and staged candidates using a broadcast Bloom filter of the key hashes.

    The filter grows with the hash count, up to a size that can still be broadcast. Saturation adds false positives
    but never false negatives. A small table is not worth the extra pass, so all its rows are returned as candidates.
    """
    if fits_broadcast(df):
        return df.limit(0), df
    hashes_df, n_hashes = stage_and_count(hashes_df.select("_digest"))
    index_bits = min(
        max((n_hashes // _KEYS_PER_WORD).bit_length(), _MIN_WORD_INDEX_BITS),
        _SIEVE_WORD_BITS,
    )
    word_index = F.shiftright("_digest", _DIGEST_BITS - index_bits)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = stage(
        hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed_df = df.withColumn("_digest", _digest(keys)).join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    is_candidate = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    unmatched_df, candidates_df = (
        probed_df.filter(condition).drop("_digest", "_word", "_bits")
        for condition in (~is_candidate, is_candidate)
    )
    return unmatched_df, stage_dense(candidates_df)
