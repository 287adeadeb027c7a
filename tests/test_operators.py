"""Test the distributed operators against brute-force results, using input designed to exercise their edge cases."""

import random
import statistics
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from factloom.operators.graphs import connected_components, find_roots
from factloom.operators.medians import compute_median_bounds
from factloom.operators.numbering import with_row_index
from factloom.operators.similarity import similar_pairs
from factloom.operators.timelines import run_length_encode, join_as_of
from factloom.session import session_settings
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


def random_time(rng: random.Random) -> str:
    parts = [
        rng.randint(low, high)
        for low, high in ((2023, 2024), (1, 2), (1, 3), (0, 1), (0, 2), (0, 2))
    ]
    return "{}-{:02d}-{:02d} {:02d}:{:02d}:{:02d}".format(*parts)[
        : rng.choice([4, 7, 10, 16, 19, 19, 19])
    ]


@pytest.mark.parametrize("span", [2**10, 2**20, 2**40, 2**63])
def test_row_index_is_contiguous_for_any_position_range(spark, span):
    rng = random.Random(span)
    positions = {
        -span,
        span - 1,
        *(rng.randrange(-span, span) for _ in range(300)),
        *range(-20, 20),
    }
    indexed_df = with_row_index(
        make_df(spark, "pos bigint", [(pos,) for pos in positions]).repartition(5),
        "pos",
    )
    assert_same_rows(
        indexed_df, [(pos, index) for index, pos in enumerate(sorted(positions))]
    )


def test_row_index_rejects_null_positions(spark):
    with pytest.raises(ValueError, match="null in 1 rows"):
        with_row_index(make_df(spark, "pos bigint", [(1,), (None,)]), "pos")


def test_median_bounds_for_groups_spanning_multiple_partitions(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.uniform(-1e9, 1e9) for _ in range(2000)],
        "tied": [float(rng.randrange(3)) for _ in range(501)],
        "halves": [1.0] * 100 + [2.0] * 100,
        None: [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_rows(
            compute_median_bounds(
                make_df(spark, "key string, value double", rows), ["key"], "value"
            )
        )
    assert_same_rows(
        actual,
        [
            (key, statistics.median_low(v), statistics.median_high(v))
            for key, v in groups.items()
        ],
    )


def test_run_length_encode_merges_runs_across_day_boundaries(spark):
    rng = random.Random(2)
    points = {
        (series, random_time(rng)): rng.choices([0, 1, None], [series**2 + 1, 1, 1])[0]
        for series in range(12)
        for _ in range(rng.choice([1, 10, 150]))
    }
    expected = []
    for series, sorted_keys in groupby(sorted(points), lambda key: key[0]):
        runs = [
            (value, [time for _, time in keys])
            for value, keys in groupby(sorted_keys, points.get)
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (series, times[0], end, len(times), value)
            for (value, times), end in zip(runs, end_times)
        ]
    df = make_df(
        spark,
        "series int, datetime string, value int",
        [(*key, value) for key, value in points.items()],
    )
    assert_same_rows(run_length_encode(df, ["series"], "value"), expected)


def test_as_of_join_matches_latest_row_with_unbounded_lookback(spark):
    rng = random.Random(3)
    left = [(rng.randrange(6), random_time(rng)) for _ in range(400)]
    right = [
        (key, random_time(rng), rng.randrange(99))
        for key in range(5)
        for _ in range(3**key)
    ]
    expected = [
        (
            key,
            time,
            *max(
                (row[1:] for row in right if row[0] == key and row[1] <= time),
                default=(None, None),
            ),
        )
        for key, time in left
    ]
    schema = "key int, datetime string"
    joined_df = join_as_of(
        make_df(spark, schema, left),
        make_df(spark, f"{schema}, pos int", right),
        ["key"],
        ["pos"],
    )
    assert_same_rows(
        joined_df.select("key", "datetime", "match.datetime", "match.pos"), expected
    )


def test_find_roots_handles_long_chains_stars_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= {node: 7 for node in range(1000, 1100)}
    parents |= {
        500: 500,
        501: 500,
        600: 601,
        601: 602,
        602: 600,
        700: 701,
        701: 700,
        702: 701,
    }
    expected = [(node, 0, node) for node in range(1, 300)] + [
        (node, 0, 8) for node in range(1000, 1100)
    ]
    expected += [(node, None, None) for node in parents if 500 <= node < 1000]
    assert_same_rows(
        find_roots(make_df(spark, "node int, parent int", parents.items())), expected
    )


def test_connected_components_handles_chains_stars_and_cycles_with_random_ids(spark):
    nodes = random.Random(4).sample(range(10_000), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    cycle = nodes[380:399]
    isolated = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle),
        (isolated, isolated),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges * 2)), expected
    )


@pytest.mark.parametrize("crowded_above", [1, 4, 10_000])
def test_similar_pairs_preserves_recall_when_splitting_skewed_buckets(
    spark, crowded_above
):
    rng = random.Random(5)
    token_sets = defaultdict(set)
    for item in range(150):
        token_sets[item] = {
            *rng.sample(range(16), 15),
            *(100 + rng.randrange(30) for _ in range(item % 5)),
        }
    token_sets.update(
        {
            150: token_sets[3],
            151: token_sets[3],
            152: {-1},
            153: {-1},
            154: set(),
            155: set(),
        }
    )
    expected = {
        (
            left,
            right,
            len(token_sets[left] & token_sets[right])
            / len(token_sets[left] | token_sets[right]),
        )
        for left, right in combinations(token_sets, 2)
        if token_sets[left]
        and 5 * len(token_sets[left] & token_sets[right])
        >= 4 * len(token_sets[left] | token_sets[right])
    }
    rows_with_duplicate_tokens = [
        (item, [*tokens, *tokens]) for item, tokens in token_sets.items()
    ]
    items_df = make_df(
        spark, "item int, tokens array<bigint>", rows_with_duplicate_tokens
    )
    actual = collect_rows(similar_pairs(items_df, 0.8, crowded_above=crowded_above))
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
