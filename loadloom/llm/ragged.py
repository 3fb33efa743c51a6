"""Ragged arrays: variable-length lists stored in one flat NumPy array for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# The golden ratio as a 64-bit fraction. It is odd, so multiplying by it loses no bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, start + 1, ...` of all spans."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first value of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most `max_weight`. An item over the limit gets its own slice."""
    bounds, start = lengths_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of unsigned integers. The high bits are the best mixed."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), values.dtype)
    for offset in range(window_size):
        hashes += values[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER.astype(values.dtype)
    return hashes


class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds
        self.lengths = bounds[1:] - bounds[:-1]

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]]) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(lists), np.int32),
            lengths_to_bounds(np.fromiter(map(len, lists), int)),
        )

    @classmethod
    def of_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_bounds(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return expand_spans(0, self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[expand_spans(self.bounds[row_indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_bounds(self.sum(mask)))

    def followed_by(self, other: "Ragged") -> "Ragged":
        bounds = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return Ragged(np.concatenate([self.values, other.values]), bounds)

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> "Ragged":
        """Return a copy with each row deduplicated and sorted in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )
