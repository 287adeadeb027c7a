"""Multi-index hashing: connect all 64-bit fingerprints that are within a small Hamming distance.

Fingerprints are split into segments. If two fingerprints are close, at least one segment differs in very few bits, so
each fingerprint enumerates a small Hamming ball around each of its segments, looks up the index entries with those
values and verifies the full distance to each candidate.

Each segment's index is partitioned into cells by the segment's leading bits. A large cell is split into tiles of
bounded size, and each tile emits a spanning forest of its matches instead of all pairs. A heavily skewed cell usually
holds one dominant cluster of near-duplicates, its core. A linear first pass connects the core, so that its members do
not have to be compared with each other again.
"""

import math
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.arrays import get_segment_indices
from factloom.operators.frames import union_all
from factloom.operators.graphs import connected_components
from factloom.storage import stage, stage_and_count

_CELLS_PER_TILE = 4
# A cell with more entry blocks than this is skewed enough to justify a first pass.
_FEW_BLOCKS = 8
_CELL = ["segment", "cell"]
_GRID = [*_CELL, "of_core"]


class Segment(NamedTuple):
    """A range of `width` fingerprint bits starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    def split(self, cell_bits: int) -> tuple["Segment", "Segment"]:
        """Split into the leading bits, which select the cell, and the trailing bits, used for lookups within it."""
        n_trailing = max(0, self.width - cell_bits)
        return Segment(
            self.shift + n_trailing, self.width - n_trailing, self.radius
        ), self._replace(width=n_trailing)

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self.shift) & ((1 << self.width) - 1)


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance`.

    A task holds about `tile_rows` index entries and as many probes at a time, regardless of skew in segment values.
    """
    distinct_df, n_fingerprints = stage_and_count(
        fingerprints_df.select("fingerprint").distinct()
    )
    cell_bits = (_CELLS_PER_TILE * n_fingerprints // tile_rows).bit_length()
    segments = [
        segment.split(cell_bits)
        for segment in plan_segments(n_fingerprints, max_distance)
    ]

    def build_visits(df: DataFrame) -> DataFrame:
        return union_all(
            _build_entries_and_probes(df, index, leading)
            for index, (leading, _) in enumerate(segments)
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(
            *segments[tile["segment"][0].as_py()], max_distance, tile
        )

    def find_edges(tiled_df: DataFrame) -> DataFrame:
        return tiled_df.groupBy(*_GRID, "tile").applyInArrow(
            process_tile, "a bigint, b bigint"
        )

    visits = build_visits(distinct_df)
    is_skewed = F.col("n_columns") > _FEW_BLOCKS
    grids, n_skewed = stage_and_count(_compute_grid_sizes(visits, tile_rows), is_skewed)
    if not n_skewed:
        return find_edges(_in_tiles(visits, grids))

    skewed_grids = stage(grids.filter(is_skewed))
    hashed_tile = F.pmod(F.xxhash64(*visits.columns), F.col("n_rows")).alias("tile")
    first_pass_edges = stage(
        find_edges(
            visits.join(skewed_grids, _GRID).select(*visits.columns, hashed_tile)
        )
    )
    components = connected_components(first_pass_edges).toDF("fingerprint", "component")
    visits = _split_core_probes(
        build_visits(stage(distinct_df.join(components, "fingerprint", "left"))),
        skewed_grids,
    )
    return first_pass_edges.unionByName(
        find_edges(_in_tiles(visits, stage(_compute_grid_sizes(visits, tile_rows))))
    )


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segments that minimize lookups and false candidates; larger tables get fewer, wider segments.

    The sum of `radius + 1` over all segments exceeds `max_distance`, so every close pair matches in at least one.
    """

    def build_segments(n_segments: int) -> list[Segment]:
        bounds = [64 * index // n_segments for index in range(n_segments + 1)]
        radii = [
            (max_distance + 1 + index) // n_segments - 1 for index in range(n_segments)
        ]
        return [
            Segment(low, high - low, radius)
            for low, high, radius in zip(bounds, bounds[1:], radii)
            if radius >= 0
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            sum(map(partial(math.comb, width), range(radius + 1)))
            * (1 + n_fingerprints / 2**width)
            for _, width, radius in segments
        )

    return min(
        map(build_segments, range(2, max(2, max_distance // 2 + 1) + 1)),
        key=estimate_cost,
    )


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]


def _build_entries_and_probes(
    fingerprints_df: DataFrame, segment_index: int, leading: Segment
) -> DataFrame:
    """Emit each fingerprint as an index entry in its own cell and as a probe of the cells in its Hamming ball.

    Distance is symmetric, so probes skip cells numbered lower than their own.
    """
    own_cell = F.shiftright("fingerprint", leading.shift).bitwiseAND(
        (1 << leading.width) - 1
    )
    entries = fingerprints_df.withColumns(
        {"segment": F.lit(segment_index), "cell": own_cell, "of_core": F.lit(False)}
    )
    exploded = entries.withColumn(
        "flip",
        F.explode(
            F.lit(
                np.array(_hamming_ball_masks(leading.width, leading.radius), np.int64)
            )
        ),
    )
    probes = (
        exploded.withColumn("cell", own_cell.bitwiseXOR(F.col("flip")))
        .filter(F.col("cell") >= own_cell)
        .drop("flip")
    )
    return entries.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True))
    )


def _split_core_probes(visits: DataFrame, skewed_grids: DataFrame) -> DataFrame:
    """Move the probes of each skewed cell's largest `component` to a separate grid, flagged by `of_core`.

    That grid only holds entries outside the component, since those inside are already connected to its probes.
    """
    visits = visits.withColumn("component", F.coalesce("component", "fingerprint"))
    component_sizes = (
        visits.join(skewed_grids, _CELL, "left_semi")
        .groupBy(*_CELL, "component")
        .count()
    )
    cores = stage(
        component_sizes.groupBy(*_CELL).agg(
            F.max_by("component", "count").alias("core")
        )
    )
    in_core = F.equal_null("component", "core")
    grid_flags = (
        F.when(F.col("is_probe"), F.array(in_core))
        .when(in_core | F.isnull("core"), F.lit([False]))
        .otherwise(F.lit([False, True]))
    )
    return (
        visits.join(cores, _CELL, "left")
        .withColumn("of_core", F.explode(grid_flags))
        .drop("component", "core")
    )


def _compute_grid_sizes(visits: DataFrame, tile_rows: int) -> DataFrame:
    """Count the probe blocks (`n_rows`) and entry blocks (`n_columns`) per grid, omitting single-tile grids."""

    def count_blocks(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / tile_rows), F.lit(1))

    is_probe = F.col("is_probe")
    grids = visits.groupBy(*_GRID).agg(
        count_blocks(is_probe).alias("n_rows"),
        count_blocks(~is_probe).alias("n_columns"),
    )
    return grids.filter("n_rows * n_columns > 1")


def _in_tiles(visits: DataFrame, grids: DataFrame) -> DataFrame:
    """Add a `tile` column by hashing each grid's rows into blocks, with one tile per (probe, entry) block pair."""

    def assign_blocks(is_hashed_side: Column, count_col: str) -> Column:
        n_blocks = F.coalesce(count_col, F.lit(1))
        hashed_block = F.array(F.pmod(F.xxhash64("fingerprint"), n_blocks))
        return F.explode(
            F.when(is_hashed_side, hashed_block).otherwise(
                F.sequence(F.lit(0), n_blocks - 1)
            )
        )

    is_probe = F.col("is_probe")
    df = visits.join(grids, _GRID, "left")
    df = df.withColumn("row", assign_blocks(is_probe, "n_rows")).withColumn(
        "column", assign_blocks(~is_probe, "n_columns")
    )
    return df.select(
        *visits.columns, (F.shiftleft("row", 32) + F.col("column")).alias("tile")
    )


def _find_tile_edges(
    leading: Segment, trailing: Segment, max_distance: int, tile: pa.Table
) -> pa.Table:
    fingerprints, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    is_probe = tile["is_probe"].to_numpy()
    values = trailing.values(fingerprints)
    probes, entries = nodes[is_probe], nodes[~is_probe]
    entries = entries[np.argsort(values[entries])]

    def find_candidates(probe_nodes: np.ndarray, radius: int) -> np.ndarray:
        masks = np.array(_hamming_ball_masks(trailing.width, radius))
        lookup_keys = (values[probe_nodes, None] ^ masks).ravel()
        starts, ends = (
            np.searchsorted(values[entries], lookup_keys, side)
            for side in ("left", "right")
        )
        key_indices, offsets = get_segment_indices(ends - starts)
        return np.stack(
            [
                probe_nodes[key_indices // len(masks)],
                entries[starts[key_indices] + offsets],
            ]
        )

    # A probe from another cell already differs in the leading bits, which reduces its remaining search radius.
    cell_distance = np.bitwise_count(
        leading.values(fingerprints[probes]) ^ tile["cell"][0].as_py()
    )
    src, dst = np.hstack(
        [
            find_candidates(probes[cell_distance == n], trailing.radius - n)
            for n in range(trailing.radius + 1)
        ]
    )
    is_match = (
        np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
        <= max_distance
    )

    roots = _label_components(len(fingerprints), src[is_match], dst[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
