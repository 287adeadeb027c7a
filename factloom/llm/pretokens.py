"""Vectorised pre-tokenisation: split a batch of texts into the words within which byte-level BPE applies merges.

A word is a run of letters, digits or other symbols, with an optional leading space; an English contraction such as
`'ll`; a run of whitespace; or a special token.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from factloom.llm.arrays import from_byte_buffer, to_byte_buffer

_SIGN, _LETTER, _DIGIT, _WHITE = range(4)
# Suffixes that form a contraction with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SURROGATES = slice(0xD800, 0xE000)
# Limits memory use: `tokenizers` allocates on the order of a hundred bytes per character that it splits.
_CODE_POINTS_PER_CALL = 4096


class ByteLevelPreTokenizer:
    """Splits texts the same way as the byte-level pre-tokenizer in the `tokenizers` library."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._class_of = _build_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words in order, and the offset of each text into that array."""
        data, offsets = to_byte_buffer(texts)
        text_spans = pairwise(offsets.tolist()) if self._special else ()
        special_spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True

        classes = self._classes(data)
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        _split_whitespace(data, classes == _WHITE, is_hard_boundary, is_word_start)
        _join_contractions(data, is_hard_boundary, is_word_start)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        word_offsets = np.flatnonzero(is_word_start)
        return from_byte_buffer(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._class_of[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._class_of[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the Unicode tables in `tokenizers`, whose version may differ from Python's.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    classes = np.full(len(code_points), _SIGN, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_DIGIT, r"\P{N}+"),
        (_WHITE, r"\S+"),
    ):
        splitter = pre_tokenizers.Split(Regex(negated_pattern), "removed")
        for chunk_start in range(0, len(code_points), _CODE_POINTS_PER_CALL):
            characters = (
                code_points[chunk_start : chunk_start + _CODE_POINTS_PER_CALL]
                .tobytes()
                .decode("utf-32-le")
            )
            for _, (start, end) in splitter.pre_tokenize_str(characters):
                classes[chunk_start + start : chunk_start + end] = char_class
    return classes


def _split_whitespace(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    """Split off the last character of each whitespace run that precedes a word; an ASCII space joins that word."""
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    is_word_start[1:-1] &= ~(is_run_end & (data[:-1] == ord(" ")))
    is_word_start[:-2] |= is_run_end & (data[:-1] < 0x80)
    non_ascii = np.flatnonzero(is_run_end & (data[:-1] >= 0x80))
    # Non-ASCII whitespace is two or three bytes long in UTF-8.
    is_word_start[
        np.where(data[non_ascii - 1] >= 0xC0, non_ascii - 1, non_ascii - 2)
    ] = True


def _join_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
