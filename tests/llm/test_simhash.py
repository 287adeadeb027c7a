"""Test SimHash fingerprints and near-duplicate clusters against a brute-force, all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from factloom.llm import hamming_index, jobs
from factloom.llm.hamming_index import build_fingerprint_edges, plan_segments
from factloom.llm.simhash import find_near_duplicates
from factloom.operators.graphs import connected_components
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(nodes: set[int], edges: list[tuple]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups |= dict.fromkeys(merged := groups[src] | groups[dst], merged)
    return {node: min(group) for node, group in groups.items()}


def cluster_by_all_pairs(
    fingerprints: set[int], max_distance: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    clusters = cluster_by_all_pairs({fp for _, fp in fingerprints})
    canonical_ids = {}
    for doc_id, fp in sorted(
        fingerprints, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        canonical_ids.setdefault(clusters[fp], doc_id)
    return [
        (doc_id, fp, canonical_ids[clusters[fp]], doc_id == canonical_ids[clusters[fp]])
        for doc_id, fp in fingerprints
    ]


def test_job_matches_all_pairs_reference(spark, warehouse):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(warehouse, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", *rest) for doc_id, fp, *rest in expected_rows(rows)
    ]
    assert_same_rows(jobs.near_duplicates(spark, warehouse), expected)


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT + " and a little more"),
        (21, "ONE"),
        (22, "a b  c"),
        (23, "A\tb\nc "),
    ]
    actual = collect_rows(find_near_duplicates(documents(spark, rows)).drop("doc_key"))
    assert_same_rows(
        [(doc_id, fp % 2**64, *rest) for doc_id, fp, *rest in actual],
        expected_rows(rows),
    )


@pytest.mark.parametrize(
    ("max_distance", "as_if_rows"), [(4, 10**3), (4, 10**11), (1, 10**3), (7, 10**3)]
)
def test_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, monkeypatch, max_distance, as_if_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(fp: int, n_bits: int) -> int:
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    unsigned_values = [
        0,
        2**64 - 1,
        *(flip_random_bits(2**63, rng.randint(1, 6)) for _ in range(500)),
    ]
    for _ in range(700):
        unsigned_values.append(
            flip_random_bits(
                unsigned_values[-1], max_distance + rng.choice([0, 0, 0, 1])
            )
        )
    fingerprints = set(np.array(unsigned_values, np.uint64).view(np.int64).tolist())

    monkeypatch.setattr(
        hamming_index,
        "plan_segments",
        lambda _, distance: plan_segments(as_if_rows, distance),
    )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = collect_rows(
        build_fingerprint_edges(fingerprints_df, max_distance, tile_rows=64)
    )
    assert components(fingerprints, edges) == cluster_by_all_pairs(
        fingerprints, max_distance
    )


def test_work_scales_linearly_with_dense_cluster_size(spark, monkeypatch):
    original_in_tiles = hamming_index._in_tiles
    tiled_row_counts = []

    def spy_in_tiles(probes_df, grids_df):
        tiled_row_counts.append(
            (tiles_df := original_in_tiles(probes_df, grids_df)).count()
        )
        return tiles_df

    monkeypatch.setattr(hamming_index, "_in_tiles", spy_in_tiles)
    # These are at Hamming distance 4 and 5, respectively, from the nearest cluster member.
    within_threshold = 0b1111 << 30
    beyond_threshold = 0b11111 << 24
    for size in (1 << 11, 1 << 13):
        fingerprints = {*range(size), within_threshold, beyond_threshold}
        fingerprints_df = make_df(
            spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
        )
        components_df = connected_components(
            build_fingerprint_edges(fingerprints_df, 4, tile_rows=128)
        )
        assert_same_rows(
            components_df, [(fp, 0) for fp in fingerprints - {0, beyond_threshold}]
        )
    assert tiled_row_counts[1] < 6 * tiled_row_counts[0]


def test_larger_tables_get_wider_segments():
    assert [(width, radius) for _, width, radius in plan_segments(10**6, 4)] == [
        (21, 0),
        (21, 1),
        (22, 1),
    ]
    assert [(width, radius) for _, width, radius in plan_segments(10**10, 4)] == [
        (32, 1),
        (32, 2),
    ]
