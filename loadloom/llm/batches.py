"""Executor-side helpers for sizing Arrow batches and processing their text as bytes or words."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadloom.llm.ragged import HASH_MULTIPLIER, Ragged, run_start_mask, slice_by_weight

# Intermediate arrays use tens of bytes per byte of text. Counting uses larger batches, which contain more repeats.
BATCH_BYTES = 1 << 20
COUNTING_BYTES = 5 << 20
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `limit` bytes of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into lists, flushing each list once it reaches `flush_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no key spans two batches, yielding each batch with a mask of group starts.

    Intended for many groups of bounded size, where the overhead of one call per group would dominate.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        is_group_start = np.logical_or.reduce(
            [run_start_mask(batch[key].to_numpy()) for key in keys]
        )
        last_group_start = np.flatnonzero(is_group_start)[-1]
        carryover = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start], is_group_start[:last_group_start]
    for batch in carryover:
        yield batch, np.arange(len(batch)) == 0


def to_object_array(array: pa.Array) -> np.ndarray:
    """Convert Arrow strings, bytes or booleans to a NumPy array. Much faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False)


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and their offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so that each input bit affects every output bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def find_word_offsets(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end byte offsets of each word. Words are delimited by ASCII whitespace."""
    data = texts.values
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_mid_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), ends


def hash_words(texts: pa.Array, fold_case: bool = True) -> Ragged:
    """Return a 64-bit hash of each word, splitting on ASCII whitespace. `fold_case` lowercases ASCII letters first."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    padded = to_utf8_bytes(pc.ascii_lower(padded) if fold_case else padded)
    data = np.append(padded.values, np.full(8, ord(" "), np.uint8))
    boundaries = np.flatnonzero(
        np.diff(
            (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r")), prepend=True
        )
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash all words in vectorized 8-byte steps. The few very long words are hashed individually.
    blocks = np.ndarray(len(padded.values), "<u8", data, strides=(1,))
    hashes = _splitmix64_finalize(
        lengths.view(np.uint64) * HASH_MULTIPLIER
        ^ blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        rows = np.flatnonzero(lengths > offset)
        next_blocks = blocks[starts[rows] + offset] & _LOW_BYTE_MASKS.take(
            lengths[rows] - offset, mode="clip"
        )
        hashes[rows] = _splitmix64_finalize(hashes[rows] ^ next_blocks)
    for row in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + lengths[row]]
        )
    return Ragged(hashes, np.searchsorted(starts, padded.bounds))
