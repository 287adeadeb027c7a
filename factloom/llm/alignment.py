"""Longest common subsequence (LCS) of two lists of line hashes, in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`."""
    common = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    if len(left) <= 1 or left == right:
        return indices

    mid = len(left) // 2
    lengths = (
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    first_half = find_lcs_indices(left[:mid], right[:split])
    second_half = find_lcs_indices(left[mid:], right[split:])
    return [indices[i] for i in first_half] + [indices[mid + i] for i in second_half]


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == line)),
            out=lengths[1:],
        )
    return lengths
