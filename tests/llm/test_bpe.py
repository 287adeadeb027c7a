"""Test that BPE encoding and decoding exactly match the `tokenizers` library."""

import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from factloom.llm import jobs
from factloom.llm.arrays import to_byte_buffer
from factloom.llm.bpe import BytePairCodec
from factloom.llm.merge_rules import MergeRules
from tests.building import make_df
from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

FRAGMENTS = [*"'stremldSa1²é中😀.<| \n\t\r\x1c\x85\xa0\u2003\u0301", "  ", "'ll", "'re"]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_reference(spark, warehouse, tokenizer):
    rows = read_table_rows(warehouse, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for row, ids in zip(
            rows, reference_token_ids(tokenizer, [row["text"] or "" for row in rows])
        )
    ]
    assert_same_rows(jobs.token_round_trip(spark, warehouse), expected)


def test_edge_case_rows_round_trip(spark, codec, tokenizer):
    actual_df = documents(spark, EDGE_CASE_ROWS).select(
        codec.encode("text"), codec.decode(codec.encode("text"))
    )
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    assert_same_rows(actual_df, zip(reference_token_ids(tokenizer, texts), texts))


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_arbitrary_batches_matches_reference(codec, tokenizer, texts):
    assert codec.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_word_boundaries_match_reference(codec, tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts += [
        f"{chr(code_point)}'s {chr(code_point)}1\n\n{chr(code_point)}"
        for code_point in code_points
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_encodes_long_words_when_cache_is_full(codec, tokenizer, monkeypatch):
    monkeypatch.setattr("factloom.llm.bpe._MEMO_BYTES", 1000)
    rng = random.Random(0)
    for text in [
        "".join(rng.choices("etaoinsh", k=30_000)),
        "=" * 1001,
        " " * 999 + "<|endoftext|>",
        "語" * 500,
    ]:
        assert codec.encode_texts(pa.array([text])).to_pylist() == reference_token_ids(
            tokenizer, [text]
        )


@pytest.mark.parametrize("seed", range(4))
def test_vocabularies_with_overlapping_and_unreachable_merges(tmp_path, seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: i
        for i, token in enumerate(
            [*tokens[:1:-1], *sorted(pre_tokenizers.ByteLevel.alphabet())]
        )
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))

    texts = [
        "".join(rng.choices("ab", k=rng.choice([*range(1, 14), 200])))
        for _ in range(2000)
    ]
    actual = BytePairCodec(tmp_path / "tiny.json").encode_texts(pa.array(texts))
    assert actual.to_pylist() == reference_token_ids(tokenizer, texts)


def test_refute_flags_only_incorrectly_tokenized_words():
    token_to_id = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    rules = MergeRules(token_to_id, [(b"b", b"c"), (b"a", b"b"), (b"a", b"a")])
    data, offsets = to_byte_buffer(pa.array(["ab", "abc", "bcab", "aaa", "aab"]))
    np.testing.assert_array_equal(
        rules.refute(rules.propose(data, offsets), offsets), [1, 4]
    )


def test_decoding_arbitrary_ids_matches_reference(spark, codec, tokenizer):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(90, 256), 50256, 60_000], k=size % 9) for size in range(400)
    ]
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*id_lists, None, [64, None, -1, 65]]],
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "ab",
    ]
    assert_same_rows(ids_df.select(codec.decode("ids")), [(text,) for text in expected])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
