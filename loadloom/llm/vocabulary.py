"""Tokenizer loading and word-level caching, which relies on a word having the same token ids in any context."""

import json
import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loadloom.llm.batches import strings_from_bytes, to_object_array, to_utf8_bytes
from loadloom.llm.ragged import Ragged

Encoder = Callable[[pa.Array], Ragged]
# Larger batches deduplicate more words, but every distinct word takes working memory.
ENCODING_BYTES = 2_200_000
_GAPS, _MARKS = " \n", ".,;:!?"
_CACHE_BYTES_PER_ENTRY = 110


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {filename}, or pass the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_json(path: str) -> str:
    """Read the JSON of a BPE tokenizer, rejecting tokenizers whose tokens could cross word boundaries."""
    json_text = Path(path).read_text(encoding="utf-8")
    config = json.loads(json_text)
    pre_tokenizer = Tokenizer.from_str(json_text).pre_tokenizer
    if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
        raise ValueError(f"{path} is not a deterministic BPE tokenizer")
    for token in config["added_tokens"]:
        has_context_flag = any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if has_context_flag or set(token["content"]) & set(_GAPS + _MARKS):
            raise ValueError(
                f"{path}: the added token {token['content']!r} depends on the text around it"
            )

    def pre_tokenize(*parts: str) -> list[str]:
        return [
            piece for part in parts for piece, _ in pre_tokenizer.pre_tokenize_str(part)
        ]

    sample_words = [
        "a",
        " b",
        ".",
        "\nc",
        " 1",
        "  d",
        *(f"{mark}e" for mark in _MARKS),
    ]
    if pre_tokenizer is None or pre_tokenize("".join(sample_words)) != pre_tokenize(
        *sample_words
    ):
        raise ValueError(f"{path} does not split text at the end of a word")
    return json_text


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_GAP = _build_byte_mask(_GAPS.encode())
_IS_MARK = _build_byte_mask(_MARKS.encode())
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = _build_byte_mask(range(0x21, 0x7F))


def find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets in UTF-8 texts that no token crosses.

    These are text boundaries, spaces or newlines after a visible character, and punctuation after a letter. Only
    one- and two-byte characters are classified. A missed boundary affects performance but not correctness.
    """
    data = texts.values
    offsets = np.flatnonzero((_IS_GAP | _IS_MARK).take(data))
    current, previous, lead_byte = (
        data.take(offsets - lag, mode="clip") for lag in range(3)
    )
    after_visible = _IS_VISIBLE[previous] | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    # Sequences with lead byte 0xC3 encode Latin-1 letters, except for the multiplication and division signs.
    after_letter = _IS_LETTER[previous] | (lead_byte == 0xC3) & (previous != 0x97) & (
        previous != 0xB7
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = np.where(_IS_GAP[current], after_visible, after_letter)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def encode_in_pieces(
    texts: Ragged, split_offsets: np.ndarray, encode: Encoder
) -> Ragged:
    """Encode texts piece by piece and concatenate the ids. `split_offsets` must include all text boundaries."""
    ids = encode(strings_from_bytes(texts.values, split_offsets))
    return Ragged(ids.values, ids.bounds[np.searchsorted(split_offsets, texts.bounds)])


def make_wordwise_encoder(encode: Encoder) -> Encoder:
    """Build a text encoder that passes each distinct word in a batch to `encode` only once."""

    def encode_distinct(words: pa.Array) -> Ragged:
        dict_array = words.dictionary_encode()
        return encode(dict_array.dictionary).take(dict_array.indices.to_numpy())

    def encode_texts(strings: pa.Array) -> Ragged:
        texts = to_utf8_bytes(strings)
        return encode_in_pieces(texts, find_word_boundaries(texts), encode_distinct)

    return encode_texts


class CachingEncoder:
    """An encoder that caches ids per distinct string, optionally seeded with a `precomputed` table of `text` and `ids`.

    Once new entries exceed about `capacity` bytes, the cache is reset to the precomputed entries.
    """

    def __init__(
        self,
        encode: Encoder,
        precomputed: pa.Table | None = None,
        capacity: int = 24 << 20,
    ):
        self._encode = encode
        self._given = precomputed
        self._capacity = capacity
        self._start_afresh()

    def _start_afresh(self) -> None:
        self._rows, self._ids, self._learned = {}, Ragged.of_lists([]), 0
        if self._given:
            self._rows = {
                text: row for row, text in enumerate(self._given["text"].to_numpy())
            }
            self._ids = Ragged.of_arrow(self._given["ids"].combine_chunks())

    def __call__(self, strings: pa.Array) -> Ragged:
        if self._learned > self._capacity:
            self._start_afresh()
        dict_array = strings.dictionary_encode()
        cache = self._rows
        rows = np.array(
            [
                cache.setdefault(text, len(cache))
                for text in to_object_array(dict_array.dictionary)
            ],
            int,
        )
        if len(misses := dict_array.dictionary.filter(rows >= len(self._ids))):
            ids = self._encode(misses)
            self._ids = self._ids.followed_by(ids)
            self._learned += (
                misses.nbytes + ids.values.nbytes + _CACHE_BYTES_PER_ENTRY * len(misses)
            )
        return self._ids.take(rows[dict_array.indices.to_numpy()])
