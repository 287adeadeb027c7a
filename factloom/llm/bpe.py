"""Byte-level BPE encoding and decoding as column functions, matching the output of the `tokenizers` library.

Encoding is speculative: each distinct word is tokenized by greedy longest match, vectorized checks validate every
adjacent token pair, and only the words that fail fall back to exact BPE merging (see `merge_rules`).
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from factloom.llm.arrays import (
    SLICE_BYTES,
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    iter_slices_by_size,
)
from factloom.llm.merge_rules import MergeRules
from factloom.llm.pretokens import ByteLevelPreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each task caches the tokens of the words it has seen, and resets the cache once it exceeds this size.
_MEMO_BYTES = 32 << 20
_BYTES_PER_TOKEN = 4


class BytePairCodec:
    """A BPE tokenizer loaded from a `tokenizers` JSON file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`.

    The file is read once, at construction. The lookup tables, bounded by the vocabulary size, are serialized with the
    tasks. Truncation and padding settings in the file are ignored, and no special tokens are added.
    """

    def __init__(self, path: str | Path | None = None):
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_byte_level_bpe(config)
        to_bytes = _make_byte_decoder()
        vocab = {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._rules = MergeRules(
            vocab, [(to_bytes(left), to_bytes(right)) for left, right in merges]
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._splitter = ByteLevelPreTokenizer(self._specials)
        id_to_token = {
            token_id: token
            for token, token_id in (*vocab.items(), *self._specials.items())
        }
        # The extra empty token at the end is the placeholder for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._forget()

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null gives an empty array; special tokens in the text get their own ids."""
        return map_texts(self.encode_texts, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        token_bytes = self._spellings

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in iter_slices_by_size(
                    id_lists.value_lengths().fill_null(0),
                    SLICE_BYTES // _BYTES_PER_TOKEN,
                ):
                    yield _decode_token_ids(token_bytes, id_lists[row_slice])

        return F.arrow_udf(decode_batches, "string")(ids)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a slice of non-null texts within a task. This is the Arrow implementation of `encode`."""
        if self._known_words.nbytes + self._known_tokens.nbytes > _MEMO_BYTES:
            self._forget()
        words, text_offsets = self._splitter.split(texts)
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        self._known_words = dict_encoded.dictionary
        self._known_tokens = pa.concat_arrays(
            [self._known_tokens, self._rules.encode(dict_encoded.dictionary[n_cached:])]
        )
        tokens = self._known_tokens.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets).cast(pa.int32()), tokens.values
        )

    def _forget(self) -> None:
        self._known_words = pa.array(list(self._specials), pa.large_binary())
        self._known_tokens = pa.array(
            [[token_id] for token_id in self._specials.values()],
            pa.large_list(pa.int32()),
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser, prefixes, suffixes or dropout is supported"
        )


def _make_byte_decoder() -> Callable[[str], bytes]:
    """Return a function that converts a vocabulary token to raw bytes.

    Vocabulary files store visible Latin-1 bytes as themselves and map the rest to code points starting at U+0100.
    """
    non_printable = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    return lambda token: token.translate(codepoint_to_byte).encode("latin-1")


def _decode_token_ids(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, token_offsets = to_byte_buffer(
        token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    texts = from_byte_buffer(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
