"""A word-level suffix array for one shard, with vectorised multi-pattern search.

Texts are arrays of word ids. ``SEPARATOR_ID`` terminates a text and never matches anything,
including itself, so matches cannot cross text boundaries. Every array must end with it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEPARATOR_ID = 0


class Matches(NamedTuple):
    """Suffix array ranges that match ``length`` words of a pattern.

    The suffixes ``suffix_array[low[i]:high[i]]`` match the pattern at offset ``starts[i]``.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling and re-sorts only the suffixes that are still tied, following Larsson and
    Sadakane, *Faster suffix sorting* (2007).
    """
    suffix_array = np.argsort(words, kind="stable")
    rank = np.empty(len(words), np.int64)
    tied = np.arange(len(words))
    keys = words[suffix_array]
    prefix_len = 1
    is_group_start = keys == SEPARATOR_ID
    while len(tied):
        is_group_start[0] = True
        is_group_start[1:] |= keys[1:] != keys[:-1]
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]

        suffixes = suffix_array[tied]
        keys = rank[suffixes] * len(words) + rank[suffixes + prefix_len]
        key_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_len = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_len,
        )
        is_group_start = np.zeros(len(tied), bool)
    return suffix_array


def search_suffixes(
    words: np.ndarray, suffix_array: np.ndarray, patterns: np.ndarray
) -> Iterator[Matches]:
    """Binary-search every suffix of ``patterns``, adding one word per step until none match."""

    def upper_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_greater = words[suffix_array[mid] + length] > targets[active]
            high[active[is_greater]] = mid[is_greater]
            low[active[~is_greater]] = mid[~is_greater] + 1
            active = active[low[active] < high[active]]
        return low

    length, starts = 0, np.arange(len(patterns))
    low, high = np.zeros_like(starts), np.full_like(starts, len(suffix_array))
    while len(starts):
        next_words = patterns[starts + length].astype(np.int64)
        low = upper_bound(next_words - 1, low, high)
        high = upper_bound(next_words, low, high)
        matched = (low < high) & (next_words != SEPARATOR_ID)
        length, starts, low, high = (
            length + 1,
            starts[matched],
            low[matched],
            high[matched],
        )
        yield Matches(length, starts, low, high)
