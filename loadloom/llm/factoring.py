"""Vectorized relative Lempel-Ziv parsing of many short texts against a reference indexed by a suffix array.

Texts are concatenated arrays of integer symbols. Each ends with a unique sentinel, so matches never cross text
boundaries. See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes for large-scale storage and
retrieval" (2010).
"""

import numpy as np

from loadloom.llm.ragged import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each iteration sorts only the suffixes that are still tied."""
    order = np.argsort(symbols)
    tied = np.arange(len(symbols))
    prefix_length = 1
    keys, ranks = symbols[order], np.empty_like(order)
    while len(tied):
        is_run_start = run_start_mask(keys)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        positions = order[tied]
        keys = ranks[positions] * len(symbols) + ranks[positions + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            positions[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


class ReferenceIndex:
    """A suffix array index over the reference sequence that texts are matched against."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.suffixes = build_suffix_array(symbols)
        self.initials = symbols[self.suffixes]

    def longest_matches(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the length of the longest reference match at each start position in the texts.

        The binary search ends between the two closest suffixes and has compared against both by then.
        """
        low, high = (
            np.searchsorted(self.initials, texts[starts], side)
            for side in ("left", "right")
        )
        max_lengths = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            ref_starts = self.suffixes[middle]
            lcp = self._shared(texts, starts[active], self.suffixes[middle])
            max_lengths[active] = np.maximum(max_lengths[active], lcp)
            too_low = self.symbols[ref_starts + lcp] < texts[starts[active] + lcp]
            low[active[too_low]], high[active[~too_low]] = (
                middle[too_low] + 1,
                middle[~too_low],
            )
        return max_lengths

    def factor(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each factor in a greedy parse. Symbols not in the reference have length 0."""
        factors = [np.zeros((2, 0), int)]
        while len(active := np.flatnonzero(starts < ends)):
            lengths = self.longest_matches(texts, starts[active])
            factors.append((starts[active], lengths))
            starts = starts[active] + np.maximum(lengths, 1)
            ends = ends[active]
        return tuple(np.concatenate(factors, axis=1))

    def _shared(
        self, texts: np.ndarray, starts: np.ndarray, ref_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) lengths of texts and reference, doubling the lookahead each step."""
        lengths = np.zeros_like(starts)
        active = np.arange(len(starts))
        lookahead = 4
        while len(active):
            offsets = lengths[active, None] + np.arange(lookahead)
            ref_symbols = self.symbols.take(
                ref_starts[active, None] + offsets, mode="clip"
            )
            mismatches = ref_symbols != texts.take(
                starts[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), lookahead
            )
            active = active[~has_mismatch]
            lookahead = 2 * lookahead
        return lengths
