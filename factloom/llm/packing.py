"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

`split_into_pieces` tokenises and splits documents, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` builds the padded sequences. A document is split only if it is longer than a sequence, or if
keeping it whole would require too much padding. Token ids are stored as little-endian unsigned 32-bit integers.
"""

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    get_segment_indices,
    iter_slices_by_size,
)
from factloom.llm.bpe import BytePairCodec
from factloom.llm.documents import sanitize_text
from factloom.storage import stage_and_count

TOKEN_DTYPE = np.dtype("<u4")

# Maximum number of windows with spare capacity to try when rebalancing an overfull one, before adding a new window.
_MAX_PARTNER_CANDIDATES = 192

# One bin of the packing, as (total item length, item indices).
Window = tuple[int, list[int]]


class PieceSlice(NamedTuple):
    """A slice of `length` tokens, starting at offset `skip`, from the piece at index `piece`."""

    piece: int
    skip: int
    length: int


def split_into_pieces(
    docs: DataFrame, codec: BytePairCodec, capacity: int = 1024, separator: int = 0
) -> DataFrame:
    """Tokenise each document, append `separator` and split the result every `capacity` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and binary
    `ids`. Null or empty text yields only the separator. Duplicate rows and null ids get no special handling.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = codec.encode_texts(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], separator
        ).astype(TOKEN_DTYPE)
        doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        doc_indices, piece_indices = get_segment_indices(-(-doc_tokens // capacity))
        lengths = np.minimum(
            capacity, doc_tokens[doc_indices] - piece_indices * capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_indices * capacity,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": from_byte_buffer(
                    ids, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[rows])
            for batch in batches
            for rows in iter_slices_by_size(pc.binary_length(batch["text"]))
        )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        split_batches,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    pool_pieces: int = 2048,
    max_padding: float = 0.005,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`doc_id`, `start`, `length`, `ids`), preserving any other columns.

    Pieces that fill a whole sequence skip the shuffle. The rest are hash-partitioned into pools of about `pool_pieces`,
    and each pool is packed independently. A pool's padding is limited to `max_padding` tokens per real token, or the
    amount needed to round up to whole sequences if that is larger. A few pieces are split further to meet this limit;
    pass `math.inf` to disable that.

    Piece ids are generated once and materialised in a staging table. Each pool reuses its piece ids as sequence ids,
    so these are unique and stable across retries, but not consecutive.

    Ties in length are broken by `doc_id`. Empty input returns no rows. The job fails if any piece is longer than
    `capacity`.
    """
    is_full = F.col("length") == capacity
    indexed = pieces.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("bigint"),
        }
    )
    indexed, n_partial = stage_and_count(indexed, ~is_full)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns("_pool").sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "sequence_id")]
        )
        return _build_placement_table(
            pool, pack_windows(pool["length"].to_pylist(), capacity, max_padding)
        )

    pool_id = F.pmod(
        F.xxhash64("sequence_id"), F.lit(max(1, math.ceil(n_partial / pool_pieces)))
    )
    pools = indexed.filter(~is_full).withColumn("_pool", pool_id).groupBy("_pool")
    return indexed.filter(is_full).unionByName(
        pools.applyInArrow(pack_pool, indexed.schema)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, padding: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `sequence_id`, `n_tokens` and binary `ids`.

    Sequences are padded to `capacity` unless `n_tokens` is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(
        ids,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(padding, TOKEN_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    ).drop("parts")


def _build_placement_table(pool: pa.Table, windows: list[list[PieceSlice]]) -> pa.Table:
    """Return one row per slice: its piece's row, trimmed to the slice's tokens, with `sequence_id` and `offset` set."""
    slices = list(chain.from_iterable(windows))
    ids = pool["ids"].to_pylist()
    piece_indices, skips, lengths = np.array(slices).T
    sequence_indices, positions = get_segment_indices(
        np.array([len(window) for window in windows])
    )
    rows = pool.take(piece_indices)
    global_offsets = lengths_to_offsets(lengths)[:-1]
    itemsize = TOKEN_DTYPE.itemsize
    updated_columns = {
        "start": rows["start"].to_numpy() + skips,
        "length": lengths,
        "ids": pa.array(
            [
                ids[piece][skip * itemsize : (skip + n) * itemsize]
                for piece, skip, n in slices
            ],
            pool["ids"].type,
        ),
        "sequence_id": pool["sequence_id"].take(sequence_indices),
        "offset": global_offsets - global_offsets[np.arange(len(slices)) - positions],
    }
    return pa.table(
        {name: updated_columns.get(name, rows[name]) for name in pool.column_names}
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float = math.inf
) -> list[list[PieceSlice]]:
    """Bin-pack pieces into balanced windows of at most `capacity` tokens and return the slices in each window.

    The window count starts at its lower bound. With two or three items per window, a single differencing pass leaves
    some windows overfull, so the heaviest is repeatedly rebalanced with one that has spare capacity. If no such window
    reduces its load, a new window is added. If that would exceed `max_padding`, the heaviest window is rebalanced with
    the lightest instead, at the cost of splitting one piece.
    """
    if max(lengths) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens cannot fit a sequence of {capacity}"
        )
    lengths, origins = list(lengths), [(piece, 0) for piece in range(len(lengths))]
    min_windows = max(1, math.ceil(sum(lengths) / capacity))
    max_windows = max(min_windows, sum(lengths) * (1 + max_padding) / capacity)
    n_unpairable = sum(2 * length > capacity for length in lengths)

    def partition_in_two(items: list[int]) -> list[Window]:
        balanced = partition_by_differencing([lengths[item] for item in items], 2)
        return [
            (load, [items[index] for index in indices]) for load, indices in balanced
        ]

    def split_at_capacity(items: list[int]) -> list[Window]:
        # Put the longest item between two balanced halves of the rest, so the split tends to fall near its middle.
        *others, longest = sorted(items, key=lengths.__getitem__)
        (_, left), (_, right) = partition_in_two(others)
        ordered = [*left, longest, *right]
        ends = list(accumulate(lengths[item] for item in ordered))
        split_index = bisect_left(ends, capacity)
        full_items = ordered[: split_index + 1]
        remaining_items = ordered[split_index + 1 :]
        if overflow := ends[split_index] - capacity:
            lengths[ordered[split_index]] -= overflow
            piece, skip = origins[ordered[split_index]]
            remaining_items.append(len(lengths))
            origins.append((piece, skip + lengths[ordered[split_index]]))
            lengths.append(overflow)
        return [(capacity, full_items), (ends[-1] - capacity, remaining_items)]

    windows = sorted(
        partition_by_differencing(
            lengths, int(min(max_windows, max(min_windows, n_unpairable)))
        )
    )
    while windows[-1][0] > capacity:
        load, items = heaviest = windows.pop()
        can_add_window = len(windows) + 2 <= max_windows
        # A partner should fit the whole overflow, but any spare capacity is preferable to splitting a piece.
        max_partner_load = 2 * capacity - load if can_add_window else capacity - 1
        if partner := _find_rebalance_partner(
            heaviest, windows, lengths, max_partner_load
        ):
            windows.remove(partner)
            rebalanced = partition_in_two(items + partner[1])
        elif can_add_window:
            rebalanced = partition_in_two(items)
        else:
            rebalanced = split_at_capacity(items + windows.pop(0)[1])
        for window in rebalanced:
            insort(windows, window)
    return [
        [PieceSlice(*origins[item], lengths[item]) for item in items]
        for _, items in windows
    ]


def _find_rebalance_partner(
    overfull: Window, windows: list[Window], lengths: list[int], max_load: int
) -> Window | None:
    """Return the fullest sampled window, up to `max_load`, for which rebalancing reduces the load difference.

    `windows` must be sorted by load. Returns None if no candidate qualifies.
    """
    load, items = overfull
    candidates = windows[: bisect_left(windows, (max_load + 1,))]
    for partner_load, partner_items in reversed(
        candidates[:: len(candidates) // _MAX_PARTNER_CANDIDATES + 1]
    ):
        if (
            _two_way_load_difference([lengths[item] for item in items + partner_items])
            < load - partner_load
        ):
            return partner_load, partner_items
    return None


def _two_way_load_difference(lengths: list[int]) -> int:
    """Return the load difference of a two-way `partition_by_differencing` without building the windows."""
    lengths.sort()
    while len(lengths) > 1:
        insort(lengths, lengths.pop() - lengths.pop())
    return lengths[0]


def partition_by_differencing(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most `n_windows` windows of near-equal load using the largest differencing method.

    Each item starts as its own partition. The two partitions with the largest spread between their heaviest and
    lightest windows are merged, pairing heavy windows with light ones, until one remains. A partition stores only its
    non-empty windows, in a heap, so the cost of a merge scales with the smaller partition.
    """
    heap = sorted(
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    )
    while len(heap) > 1:
        (_, item, max_load, windows), (_, _, other_max_load, other_windows) = (
            heapq.heappop(heap),
            heapq.heappop(heap),
        )
        max_load = max(max_load, other_max_load)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Each partition's heaviest windows pair with the other's empty ones, so only the lightest need combining.
        n_combined = max(0, len(windows) + len(other_windows) - n_windows)
        other_windows.sort()
        for index in reversed(range(n_combined)):
            load, items = heapq.heappop(windows)
            other_windows[index] = (
                load + other_windows[index][0],
                items + other_windows[index][1],
            )
            max_load = max(max_load, other_windows[index][0])
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(heap, (min_load - max_load, item, max_load, windows))
    return heap[0][3]
