"""Count byte-level BPE tokens with vectorized merges over all pre-tokens in a batch.

The pre-tokens form the rows of a ragged array. At each step, every row merges all occurrences of its own lowest-ranked
pair. A row is finished when it has no mergeable pairs left, and its remaining symbols are its tokens.

A row needs one step per merge rank it uses, so a very long row would be rescanned thousands of times. Long rows are
therefore split into pieces that are merged independently. Adjacent pieces are concatenated and merged again if
re-encoding the two tokens around their split point (a "join") gives a different result.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from loadloom.llm.batches import split_by_text_size, to_object_array, to_utf8_bytes
from loadloom.llm.ragged import Ragged, lengths_to_bounds, run_start_mask, expand_spans
from loadloom.llm.tables import select_clean_texts
from loadloom.llm.vocabulary import (
    ENCODING_BYTES,
    read_tokenizer_json,
    make_wordwise_encoder,
)

# Fast path: most words contain only Latin, Greek or Cyrillic letters and can be encoded in bulk with a lookup table.
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
_PLAIN_WORD_PATTERN = f"^ ?[{_PLAIN_LETTERS}]+$"
_PIECE_SYMBOLS = 64
# If a split point is still invalid after this many rounds, all later split points are dropped along with it.
_CAREFUL_ROUNDS = 8


def _to_code_points(texts: Sequence[str]) -> Ragged:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    return Ragged(code_points, lengths_to_bounds(np.fromiter(map(len, texts), int)))


class VectorizedBpeMerger:
    """Array-based byte-level BPE merging. The `tokenizers` library handles only normalization and pre-tokenization."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = model["vocab"]
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        if (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or set(alphabet) - set(vocabulary)
        ):
            raise ValueError("array merging needs a plain byte-level BPE tokenizer")
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Pre-tokens use one character per byte. Each special token gets a placeholder character beyond that alphabet.
        placeholders = {
            special: chr(ord(max(alphabet)) + offset)
            for offset, special in enumerate(self.special_ids, 1)
        }
        self.special_letters = placeholders
        self.inner_ids, self.final_ids = np.zeros(
            (2, ord(max(alphabet)) + len(placeholders) + 1), np.int32
        )
        for char in alphabet:
            self.inner_ids[ord(char)] = vocabulary[char]
            self.final_ids[ord(char)] = vocabulary[
                char + (model.get("end_of_word_suffix") or "")
            ]
        for special, char in placeholders.items():
            self.final_ids[ord(char)] = self.special_ids[special]

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self.merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self.no_rank = len(merges)
        self.spelling = self._plain_spelling()

    def __call__(self, words: pa.Array) -> Ragged:
        is_plain = to_object_array(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        ) & (self.spelling is not None)
        plain = (
            self._spell_plain(words.filter(is_plain))
            if is_plain.any()
            else Ragged.of_lists([])
        )
        pre_tokenized = list(
            map(self._pre_tokens, to_object_array(words.filter(~is_plain)))
        )
        chars = plain.followed_by(
            _to_code_points([pre_token for word in pre_tokenized for pre_token in word])
        )
        symbols = self.inner_ids[chars.values]
        last_positions = chars.bounds[1:] - 1
        symbols[last_positions] = self.final_ids[chars.values[last_positions]]
        merged = self.merge(Ragged(symbols, chars.bounds))
        pre_tokens_per_word = np.append(
            np.ones(len(plain), int), np.fromiter(map(len, pre_tokenized), int)
        )
        input_order = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return Ragged(
            merged.values, merged.bounds[lengths_to_bounds(pre_tokens_per_word)]
        ).take(input_order)

    def merge(self, rows: Ragged) -> Ragged:
        """Apply BPE merges to each row and return the resulting tokens. Rows must be non-empty.

        Splitting long rows does not change the result, because a token sequence is a row's BPE encoding if and only if
        every adjacent pair of tokens re-encodes to itself.
        """
        n_splits = (rows.lengths - 1) // _PIECE_SYMBOLS
        split_points = (
            np.repeat(rows.bounds[:-1], n_splits)
            + (expand_spans(0, n_splits) + 1) * _PIECE_SYMBOLS
        )
        tokens = self._merge_in_step(_split_rows_at(rows, split_points))
        unchecked, rounds = split_points, 0
        while len(unchecked) and len(
            invalid := self._wrong_joins(rows.values, tokens, unchecked)
        ):
            # In a run like `aaaa`, fixing one split point shifts the tokens at the next, so remerge the whole run.
            propagates = _repeats_at_joins(tokens, split_points) | (
                rounds >= _CAREFUL_ROUNDS
            )
            drop_mask = _propagate_marks(np.isin(split_points, invalid), propagates)
            dropped = split_points[drop_mask]
            split_points = split_points[~drop_mask]
            pieces = _split_rows_at(rows, split_points)
            combined = np.unique(np.searchsorted(pieces.bounds, dropped) - 1)
            tokens[expand_spans(pieces.bounds[combined], pieces.lengths[combined])] = (
                self._merge_in_step(pieces.take(combined))
            )
            unchecked = np.intersect1d(
                split_points, pieces.bounds[np.append(combined, combined + 1)]
            )
            rounds = rounds + 1
        return Ragged(tokens, rows.bounds).where(tokens >= 0)

    def _wrong_joins(
        self, symbols: np.ndarray, tokens: np.ndarray, split_points: np.ndarray
    ) -> np.ndarray:
        """Return the split points whose two adjacent tokens change when their symbols are re-encoded as one row."""
        starts = np.append(np.flatnonzero(tokens >= 0), len(tokens))
        right = np.searchsorted(starts, split_points)
        lengths = starts[right + 1] - starts[right - 1]
        positions = expand_spans(starts[right - 1], lengths)
        pairs = Ragged(symbols[positions], lengths_to_bounds(lengths))
        return split_points[
            pairs.sum(self._merge_in_step(pairs) != tokens[positions]) > 0
        ]

    def _merge_in_step(self, rows: Ragged) -> np.ndarray:
        """Merge all rows in lockstep. Return each token ID at its start position, and -1 everywhere else."""
        result = np.full(len(rows.values), -1, np.int32)
        symbols = rows.values.copy()
        positions = np.arange(len(result), dtype=np.int32)
        lengths = rows.lengths
        ranks = self._ranks(symbols, positions)
        while len(lengths):
            bounds = lengths_to_bounds(lengths)
            ranks[bounds[1:] - 1] = self.no_rank
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks < self.no_rank
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]

            pair_starts = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[pair_starts] = self.merged_ids[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts - 1] = -1
            is_active[pair_starts + 1] = False
            merge_counts = np.bincount(
                np.searchsorted(bounds[1:], pair_starts, "right"),
                minlength=len(lengths),
            )
            lengths = (lengths - merge_counts)[min_ranks < self.no_rank]
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols, stale)
        return result

    def _pre_tokens(self, word: str) -> list[str]:
        first, *parts = self.special.split(word)
        pre_tokens = self._split(first)
        for special, rest in zip(parts[::2], parts[1::2]):
            pre_tokens += [self.special_letters[special], *self._split(rest)]
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        return [
            pre_token for pre_token, _ in self.splitter.pre_tokenize_str(normalized)
        ]

    def _plain_spelling(self) -> Ragged | None:
        """Build the per-character byte-level lookup table, or return None if a plain word is not a single pre-token."""
        lookup = [""] * (ord(_PLAIN_LETTERS[-1]) + 1)
        for letter in _PLAIN_LETTERS:
            lookup[ord(letter)] = "".join(self._split(letter))
        lookup[ord(" ")] = "".join(self._split(" a")).removesuffix("a")
        probes = _PLAIN_LETTERS, f" {_PLAIN_LETTERS[::-1]}"
        matches_tokenizer = all(
            self._split(word) == [word.translate(lookup)] for word in probes
        )
        return (
            _to_code_points(lookup)
            if matches_tokenizer and not any(map(str.isalpha, self.special_ids))
            else None
        )

    def _spell_plain(self, words: pa.Array) -> Ragged:
        encoded = self.spelling.take(
            _to_code_points([to_utf8_bytes(words).values.tobytes().decode()]).values
        )
        return Ragged(
            encoded.values,
            encoded.bounds[lengths_to_bounds(pc.utf8_length(words).to_numpy())],
        )

    def _ranks(self, symbols: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(
            symbols[pair_starts].astype(np.int64) << 32
            | symbols.take(pair_starts + 1, mode="clip")
        )
        return np.where(ranks < 0, self.no_rank, ranks).astype(np.int32)


def _split_rows_at(rows: Ragged, split_points: np.ndarray) -> Ragged:
    return Ragged(
        rows.values,
        np.insert(
            rows.bounds, np.searchsorted(rows.bounds, split_points), split_points
        ),
    )


def _repeats_at_joins(tokens: np.ndarray, split_points: np.ndarray) -> np.ndarray:
    """Check for a repeated token right after each split point, skipping the first token since it may be partial."""
    starts = np.flatnonzero(tokens >= 0)
    second, third = (
        tokens[starts.take(np.searchsorted(starts, split_points) + offset, mode="clip")]
        for offset in (1, 2)
    )
    return second == third


def _propagate_marks(marked: np.ndarray, propagates: np.ndarray) -> np.ndarray:
    """Forward-fill each mark across the consecutive positions where `propagates` is true."""
    positions = np.arange(len(marked))
    last_stop = np.maximum.accumulate(np.where(marked | propagates, -1, positions))
    return np.maximum.accumulate(np.where(marked, positions, -1)) > last_stop


def _select_non_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, since overlapping pairs (as in `aaaa`) merge left to right."""
    run_starts = np.maximum.accumulate(
        np.where(
            run_start_mask(pair_starts - np.arange(len(pair_starts))), pair_starts, 0
        )
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


def _count_batch_tokens(
    merger: VectorizedBpeMerger, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = make_wordwise_encoder(merger)
    for batch in split_by_text_size(batches, ENCODING_BYTES):
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        n_tokens = encode(batch["text"]).lengths
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every document, without a shuffle.

    No BOS or EOS token is added, and a special token that appears in the text counts as one token. A null or empty
    text has zero tokens. Each input row produces one output row, even if its ID is null or duplicated. Other columns
    are ignored, regardless of their names.
    """
    count_fn = partial(
        _count_batch_tokens, VectorizedBpeMerger(read_tokenizer_json(tokenizer_file))
    )
    return select_clean_texts(docs).mapInArrow(
        count_fn, "doc_id long, n_bytes long, n_tokens long"
    )
