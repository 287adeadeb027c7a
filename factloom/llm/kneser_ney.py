"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from factloom.llm.arrays import SortedArrayMap, lengths_to_offsets, sum_segments

_SPACE = ord(" ")
# Unseen characters back off to a uniform distribution over an alphabet the size of the Basic Multilingual Plane.
_ALPHABET_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Grams(NamedTuple):
    """A batch of texts as `distinct` n-grams, the index of the one ending at each character, and per-text `offsets`."""

    distinct: np.ndarray
    ending_at: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> "Grams":
        """Extract n-grams after appending a space, lowercasing and collapsing each run of non-letters to one space."""
        code_points = np.frombuffer(
            "".join(text + " " for text in texts).encode("utf-32-le"), "<u4"
        )
        code_points = _build_case_fold_table(code_points)[code_points]
        kept_indices = np.flatnonzero(
            (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
        )
        offsets = np.searchsorted(
            kept_indices,
            lengths_to_offsets(np.array([len(text) + 1 for text in texts])),
        )

        # Pad with spaces before each text and after the last, so that n-grams never cross text boundaries.
        pad_indices = np.repeat(offsets, order)
        windows = sliding_window_view(
            np.insert(code_points[kept_indices], pad_indices, _SPACE), order
        )
        valid_indices = np.flatnonzero(
            np.insert(np.ones(len(kept_indices), bool), pad_indices, False)[order - 1 :]
        )
        ending_at, hashes = pd.factorize(_hash_ngrams(windows)[valid_indices])
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[ending_at] = valid_indices
        return cls(windows[unique_indices], ending_at, offsets)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average `values`, given per distinct n-gram, over the characters of each text. Empty texts get zero."""
        return sum_segments(values[self.ending_at], self.offsets) / np.maximum(
            np.diff(self.offsets), 1
        )


class KneserNey(NamedTuple):
    """The discounted probability of each n-gram (`shares`) and the backoff weight of each context (`backoffs`)."""

    shares: SortedArrayMap
    backoffs: SortedArrayMap

    @classmethod
    def fit(cls, corpus: Grams) -> "KneserNey":
        """Fit with raw counts at the highest order and continuation counts (distinct preceding characters) below it."""
        ngrams = corpus.distinct
        counts = np.bincount(corpus.ending_at)
        levels = []
        while ngrams.shape[1]:
            n_singletons = np.count_nonzero(counts == 1) + 1
            n_doubletons = np.count_nonzero(counts == 2) + 1
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            probs = (counts - discount) / totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / totals
            levels.append(
                (
                    _hash_ngrams(ngrams),
                    probs.astype(np.float32),
                    contexts,
                    backoffs.astype(np.float32),
                )
            )
            _, unique_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_indices, 1:]
        keys, probs, contexts, backoffs = map(np.concatenate, zip(*levels))
        return cls(SortedArrayMap(keys, probs), SortedArrayMap(contexts, backoffs))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given the preceding ones."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for length in range(1, ngrams.shape[1] + 1):
            backoff = self.backoffs.get(_hash_ngrams(ngrams[:, -length:-1]), 1)
            probability = (
                self.shares.get(_hash_ngrams(ngrams[:, -length:]), 0)
                + backoff * probability
            )
        return -np.log2(probability)


def _build_case_fold_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table for the given code points that lowercases letters and marks and maps the rest to a space."""
    counts = np.bincount(code_points)
    table = np.full(len(counts), _SPACE, np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), ngrams.shape[1] << 32, np.uint64)
    for column in ngrams.T:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)
