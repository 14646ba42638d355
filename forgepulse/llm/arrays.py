"""NumPy helpers for tasks: ragged arrays and 64-bit hashes.

A ragged array is a flat array plus ``bounds``: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele et al., 2014).
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """The running totals of ``counts``, from 0."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each pair, end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def reduce_lists(
    values: np.ndarray, bounds: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list of a ragged array; an empty one gives 0. Booleans are counted."""
    result = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    filled = np.flatnonzero(np.diff(bounds))
    result[filled] = operation.reduceat(values, bounds[filled], dtype=result.dtype)
    return result


def chunk_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to less than ``target`` plus that of their last item."""
    firsts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target, prepend=-1)
    )
    return (
        slice(first, stop) for first, stop in pairwise([*firsts.tolist(), len(sizes)])
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_struct_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Ragged arrays with common bounds as one Arrow column of lists of records."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )


def from_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The elements and bounds of an Arrow column of lists. A null list is empty."""
    return column.flatten(), counts_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that every bit of the result depends on all of theirs."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN)
    mixed ^= mixed >> 30
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(*parts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash aligned arrays of integers element by element. Their order and the seed matter."""
    total = np.full(len(parts[0]), seed + 1, np.uint64)
    for part in parts:
        total *= MIX_FIRST
        total += part.astype(np.uint64, copy=False)
    return mix_bits(total)


class RangeHasher:
    """Polynomial hashes of any ranges of a sequence, in constant time each."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, MIX_SECOND, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + 1) * powers[:-1], out=self._sums[1:])
        self._shift_back = powers[::-1]
        self._scale = np.uint64(pow(int(powers[-1]), -1, 1 << 64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (
            (self._sums[end] - self._sums[start])
            * self._shift_back[start]
            * self._scale
        )


class SortedKeyIndex:
    """Look up hashes among sorted, distinct keys. A directory of their top bits replaces bisection."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray | None = None):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._numbers = np.append(
            order if numbers is None else numbers[order], -1
        ).astype(np.int32)
        bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        prefixes = (self._keys >> self._shift).view(np.int64)
        self._directory = np.repeat(
            np.arange(len(prefixes), dtype=np.int32), np.diff(prefixes, prepend=-1)
        )

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash's key, by default its place as given, or -1 if there is none."""
        wanted = hashes.ravel()
        slots = self._directory.take((wanted >> self._shift).view(np.int64)).astype(
            np.int64
        )
        met = self._keys.take(slots)
        behind = np.flatnonzero(met < wanted)
        while len(behind):
            slots[behind] += 1
            met[behind] = self._keys[slots[behind]]
            behind = behind[met[behind] < wanted[behind]]
        return np.where(met == wanted, self._numbers.take(slots), -1).reshape(
            hashes.shape
        )
