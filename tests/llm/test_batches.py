from itertools import chain, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.batches import split_by_text_size, rebatch_by_key, hash_words
from tests.llm.corpus import words_of

FRAGMENTS = [*" \t\n\v\f\r\0\x08\x0e\x1c\xa0aAéÉ", "b" * 7, "b" * 8, "B" * 31]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["skipped", *texts])[1:])
    words = list(map(words_of, texts))
    assert hashes.lengths.tolist() == list(map(len, words))
    assert (
        len(set(zip(chain(*words), hashes.values)))
        == len(set(chain(*words)))
        == len(set(hashes.values))
    )


def test_similar_words_have_no_hash_collisions():
    words = [
        f"0123456{a}890{b}234{c}"
        for a, b, c in product(map(chr, range(0x5B, 0x7F)), repeat=3)
    ]
    assert len(np.unique(hash_words(pa.array(words)).values >> 12)) == len(words)


def test_oversized_text_gets_its_own_batch():
    batches = split_by_text_size(
        [pa.record_batch({"text": ["ab", "", "cd", "e" * 9, "f"]})], limit=4
    )
    assert [batch["text"].to_pylist() for batch in batches] == [
        ["ab", "", "cd"],
        ["e" * 9],
        ["f"],
    ]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3, 4])
    ]
    rebatched = [
        (batch["key"].to_pylist(), is_group_start.sum())
        for batch, is_group_start in rebatch_by_key(batches, "key")
    ]
    assert rebatched == [([1, 1, 1], 1), ([2, 2, 3], 2), ([4], 1)]
