"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`."""
    common = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common]
    aligned = _align(
        [left[i] for i in indices], [item for item in right if item in common]
    )
    return [indices[i] for i in aligned]


def _align(left: list[int], right: list[int]) -> list[int]:
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [i for i, item in enumerate(left) if item in right]
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[: mid - 1 : -1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    suffix_indices = _align(left[mid:], right[split:])
    return _align(left[:mid], right[:split]) + [mid + i for i in suffix_indices]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    right_array = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == item))
        )
    return row
