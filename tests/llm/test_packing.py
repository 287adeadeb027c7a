"""Test that packing assigns every token to exactly one piece and produces balanced sequences with little padding."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.llm import jobs
from factloom.llm.packing import (
    TOKEN_DTYPE,
    assemble_sequences,
    partition_by_differencing,
    split_into_pieces,
    pack_windows,
    pack_pieces,
)
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def reference_pack_sequences(
    tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for start in range(0, len(ids), capacity):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, start, len(piece_ids), len(ids), piece_ids.tobytes())
            )
    return pieces


def test_job_packs_every_token_with_little_padding(spark, warehouse, tokenizer):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(warehouse, "documents")
    ]
    pieces = jobs.packed_pieces(spark, warehouse).toArrow().to_pylist()

    unmatched = defaultdict(list)
    for doc_id, start, _, doc_tokens, ids in reference_pack_sequences(
        tokenizer, rows, 1024
    ):
        unmatched[doc_id, doc_tokens, start].append(ids)
    n_reference_pieces = sum(map(len, unmatched.values()))
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_key, n_bytes = (piece["doc_id"], piece["doc_tokens"]), 4 * piece["length"]
        candidates = unmatched[(*doc_key, piece["start"])]
        ids = candidates.pop(
            [zlib.crc32(ids[:n_bytes]) for ids in candidates].index(piece["ids_crc32"])
        )
        assert 0 < n_bytes <= len(ids)
        if ids[n_bytes:]:
            unmatched[(*doc_key, piece["start"] + piece["length"])].append(
                ids[n_bytes:]
            )
    assert not any(unmatched.values())

    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 1024 and len(lengths) <= math.ceil(
        1.005 * sum(lengths) / 1024
    )
    assert len(pieces) <= 1.1 * n_reference_pieces


def test_pieces_split_during_packing_round_trip(spark, codec, tokenizer):
    texts = {seed: prose(seed, 14) for seed in range(200)}
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, texts.items()), codec, 96),
        96,
        pool_pieces=50,
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df, 96).select("sequence_id", "ids"))
    )
    pieces = sorted(
        collect_rows(
            packed_df.select("doc_id", "start", "length", "sequence_id", "offset")
        )
    )
    ids_by_doc = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in pieces:
        assert start == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_DTYPE)[
            offset : offset + length
        ].tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == texts
    assert any(start % 96 for _, start, *_ in pieces)


def test_edge_case_rows_round_trip_through_padded_sequences(spark, codec, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, prose(seed, seed % 50)) for seed in range(300)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), codec, 96),
        96,
        pool_pieces=40,
        max_padding=math.inf,
    )
    pieces = packed_df.toArrow().to_pylist()
    sequences = {
        sequence_id: sequence
        for sequence_id, *sequence in collect_rows(
            assemble_sequences(packed_df, 96, padding=7)
        )
    }
    assert sorted(sequence_lengths(pieces)) == sorted(
        n_tokens for n_tokens, _ in sequences.values()
    )

    def get_stored_ids(piece: dict) -> bytes:
        return sequences[piece["sequence_id"]][1][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]

    actual = [
        (p["doc_id"], p["start"], p["length"], p["doc_tokens"], get_stored_ids(p))
        for p in pieces
    ]
    assert_same_rows(actual, reference_pack_sequences(tokenizer, rows, 96))
    for n_tokens, ids in sequences.values():
        assert np.frombuffer(ids, TOKEN_DTYPE)[n_tokens:].tolist() == [7] * (
            96 - n_tokens
        ) * (n_tokens.bit_count() > 1)


def test_sequence_with_power_of_two_length_is_not_padded(spark, codec):
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, [(1, "one two three")]), codec)
    )
    assert_same_rows(
        assemble_sequences(packed_df).selectExpr("n_tokens", "length(ids)"), [(4, 16)]
    )


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 40])
def test_partitioning_matches_largest_differencing_method(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**9), 30)
    partitions = [[length] + [0] * (n_windows - 1) for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(left), sorted(right, reverse=True))]
        )

    windows = partition_by_differencing(lengths, n_windows)
    assert sorted(load for load, _ in windows) == sorted(filter(None, partitions[0]))
    assert all(load == sum(lengths[item] for item in items) for load, items in windows)
    assert sorted(item for _, items in windows for item in items) == list(range(30))


def test_adds_windows_until_none_exceeds_capacity():
    assert len(pack_windows([4, 5, 6, 7, 8], capacity=16)) == 2
    assert len(pack_windows([4, 4, 4, 4, 4], capacity=10)) == 3
    with pytest.raises(ValueError, match="cannot fit"):
        pack_windows([11], capacity=10)


def test_max_padding_limits_padding_when_no_two_pieces_fit_together():
    assert len(pack_windows([600] * 1000, capacity=1024)) == 1000
    assert len(pack_windows([600] * 1000, capacity=1024, max_padding=0.005)) == 588


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 32), min_size=1, max_size=60),
    st.sampled_from([0, 0.05, 0.3, math.inf]),
)
def test_windows_contain_each_token_once_and_respect_max_padding(lengths, max_padding):
    windows = pack_windows(lengths, 32, max_padding)
    tokens = [
        (piece, start + i)
        for window in windows
        for piece, start, length in window
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (piece, i) for piece, length in enumerate(lengths) for i in range(length)
    ]
    assert all(0 < sum(part.length for part in window) <= 32 for window in windows)
    assert all(part.length for window in windows for part in window)
    assert len(windows) <= min(
        len(lengths),
        max(math.ceil(sum(lengths) / 32), sum(lengths) * (1 + max_padding) / 32),
    )
