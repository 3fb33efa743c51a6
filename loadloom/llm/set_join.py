"""Exact Jaccard similarity join over the sets in one task, with index-level and answer-level skipping.

Index-level skipping: each inverted list is split into blocks by set size and sorted by the token's position in its
set, so the first entry that fails the position filter prunes the rest of its block. Answer-level skipping: a set
similar to an already joined one reuses that set's overlap counts, adjusted for the few tokens that differ. See
Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np

from loadloom.llm.ragged import Ragged, lengths_to_bounds, run_start_mask, expand_spans


class JaccardThreshold:
    """Filter bounds for a Jaccard threshold. Uses integer arithmetic so that pairs exactly at the threshold match."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self.part, self.whole = (
            Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def smallest_partner(self, size):
        return -(-size * self.part // self.whole)

    def largest_partner(self, size, position):
        """Return the maximum size of a similar set, given that the first shared token is at `position`."""
        return (size - position) * (self.part + self.whole) // self.part - size

    def overlap(self, size, other_size):
        """Return the minimum overlap required for sets of the given sizes to be similar."""
        return -(-(size + other_size) * self.part // (self.part + self.whole))

    def witnesses(self, size):
        """Return how many tokens shared with a similar set are guaranteed to be in a set's prefix."""
        return np.minimum(size, 2 + size // 14)

    def prefixes(self, sets: Ragged) -> Ragged:
        """Return each sorted set's prefix, whose length is the most tokens a similar set can lack plus `witnesses`."""
        sizes = sets.lengths
        prefix_lengths = np.minimum(
            sizes - self.smallest_partner(sizes) + self.witnesses(sizes), sizes
        )
        return Ragged(
            sets.values[expand_spans(sets.bounds[:-1], prefix_lengths)],
            lengths_to_bounds(prefix_lengths),
        )


class SetSimilarityJoin:
    """Finds the pairs of similar sets whose first shared token is in `owned_tokens`.

    Args:
        sets: Non-empty sets ordered by ascending size, each with its tokens in ascending order.
        sides: The join side of each set. If given, only sets on different sides are paired.
    """

    def __init__(
        self,
        sets: Ragged,
        owned_tokens: np.ndarray,
        threshold: JaccardThreshold,
        sides: np.ndarray | None = None,
    ):
        tokens, token_ids = np.unique(sets.values, return_inverse=True)
        self.sets = Ragged(token_ids, sets.bounds)
        self.sizes = sets.lengths
        self.n_tokens = len(tokens)
        self.threshold, self.sides = threshold, sides
        owned_indices = np.searchsorted(tokens[:-1], owned_tokens)
        self.owned = np.zeros(self.n_tokens + 1, bool)
        self.owned[owned_indices[tokens[owned_indices] == owned_tokens]] = True

        prefixes = threshold.prefixes(self.sets)
        self.radix = int(self.sizes[-1]) + 2
        set_ids = prefixes.owners()
        positions = prefixes.positions()
        block_keys = prefixes.values * self.radix + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_start_mask(block_keys[order])
        self.block_keys = block_keys[order][is_block_start]
        self.block_starts = np.flatnonzero(is_block_start)
        self.entry_keys = (np.cumsum(is_block_start) - 1) * self.radix + positions[
            order
        ]
        self.entry_sets = set_ids[order]

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set indices, each with the indices of earlier similar sets. No pair is emitted twice."""
        pending = np.ones(len(self.sets), bool)
        for anchor in range(len(self.sets) - 1, 0, -1):
            if pending[anchor] and len(candidates := self._probe(anchor)):
                overlap_cache = np.full(len(self.sets), -1)
                matches = self._similar(
                    anchor,
                    candidates,
                    self._overlaps(anchor, candidates, overlap_cache),
                )
                yield anchor, matches
                for neighbor in matches[pending[matches] & (matches > 0)]:
                    yield neighbor, self._derive(neighbor, anchor, overlap_cache)
                pending[matches] = False

    def _probe(self, row: int) -> np.ndarray:
        """Probe the index with a set's prefix for earlier candidates, scanning each block up to the position bound."""
        size, threshold = self.sizes[row], self.threshold
        prefix = self.sets[row][: size - threshold.smallest_partner(size) + 1]
        max_sizes = np.minimum(
            size, threshold.largest_partner(size, np.arange(len(prefix)))
        )
        first_blocks = np.searchsorted(
            self.block_keys, prefix * self.radix + threshold.smallest_partner(size)
        )
        blocks = expand_spans(
            first_blocks,
            np.searchsorted(self.block_keys, prefix * self.radix + max_sizes, "right")
            - first_blocks,
        )
        tokens, sizes = np.divmod(self.block_keys[blocks], self.radix)
        max_entry_keys = blocks * self.radix + sizes - threshold.overlap(size, sizes)
        scan_lengths = (
            np.searchsorted(self.entry_keys, max_entry_keys, "right")
            - self.block_starts[blocks]
        )
        first_shared = np.full(len(self.sets), self.n_tokens)
        np.minimum.at(
            first_shared,
            self.entry_sets[expand_spans(self.block_starts[blocks], scan_lengths)],
            tokens.repeat(scan_lengths),
        )
        is_candidate = self.owned[first_shared[:row]]
        return np.flatnonzero(
            is_candidate
            if self.sides is None
            else is_candidate & (self.sides[:row] != self.sides[row])
        )

    def _overlaps(
        self, anchor: int, candidates: np.ndarray, overlap_cache: np.ndarray
    ) -> np.ndarray:
        """Count the tokens the anchor shares with each candidate, memoizing the counts in `overlap_cache`."""
        uncached = candidates[overlap_cache[candidates] < 0]
        if len(uncached):
            in_anchor = np.zeros(self.n_tokens, bool)
            sets = self.sets.take(uncached)
            in_anchor[self.sets[anchor]] = True
            overlap_cache[uncached] = sets.sum(in_anchor[sets.values])
        return overlap_cache[candidates]

    def _derive(self, row: int, anchor: int, overlap_cache: np.ndarray) -> np.ndarray:
        """Derive a set's matches from its anchor's overlap counts instead of intersecting it with each candidate."""
        candidates = self._probe(row)
        if not len(candidates):
            return candidates
        added = self._holding_difference(row, anchor)
        removed = self._holding_difference(anchor, row)
        return self._similar(
            row,
            candidates,
            self._overlaps(anchor, candidates, overlap_cache)
            + (added - removed)[candidates],
        )

    def _holding_difference(self, row: int, other_row: int) -> np.ndarray:
        """Count each set's overlap with the tokens that are in set `row` but not in set `other_row`."""
        tokens = np.setdiff1d(self.sets[row], self.sets[other_row], assume_unique=True)
        return np.bincount(self._holders.take(tokens).values, minlength=len(self.sets))

    @cached_property
    def _holders(self) -> Ragged:
        return Ragged(
            self.sets.owners()[np.argsort(self.sets.values)],
            lengths_to_bounds(np.bincount(self.sets.values)),
        )

    def _similar(
        self, row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps >= self.threshold.overlap(self.sizes[row], self.sizes[candidates])
        ]
