"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the same chunks
wherever it appears. Each repeated chunk in the corpus is encoded once. The most frequent are cached in every task,
and the token ids of the rest are joined to the documents that contain them.

A chunk boundary may fall inside a token. To detect this, the chunks on either side of a boundary are re-encoded
together. If the ids differ, the chunks are merged and their outer boundaries are rechecked, until no mismatch
remains. The result equals the encoding of the whole text, because a token sequence is a valid BPE encoding if and
only if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from loadloom.llm.batches import (
    split_by_text_size,
    strings_from_bytes,
    to_object_array,
    to_utf8_bytes,
)
from loadloom.llm.ragged import Ragged, rolling_hash, run_start_mask
from loadloom.llm.tables import (
    find_count_threshold,
    broadcast_if_small,
    store,
    select_clean_texts,
)
from loadloom.llm.token_counts import VectorizedBpeMerger
from loadloom.llm.vocabulary import (
    ENCODING_BYTES,
    CachingEncoder,
    encode_in_pieces,
    read_tokenizer_json,
    find_word_boundaries,
    make_wordwise_encoder,
)

_HASH_WINDOW = 8
# Chunks are longer than the pre-tokenizer's lookahead of a few characters, so only adjacent chunks affect them.
_MIN_CHUNK_BYTES = 16
# Shorter chunks are cheaper to encode than to count for deduplication.
_MIN_SHARED_BYTES = 64


class ContentDefinedChunker:
    """Splits text where the rolling hash of the preceding bytes is below a threshold, about every `chunk_bytes`."""

    def __init__(self, tokenizer_json: str, chunk_bytes: int):
        special_tokens = (
            Tokenizer.from_str(tokenizer_json).get_added_tokens_decoder().values()
        )
        self.min_bytes = max(
            [
                _MIN_CHUNK_BYTES,
                *(len(token.content.encode()) for token in special_tokens),
            ]
        )
        self.chunk_bytes = chunk_bytes

    def cuts(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return all chunk boundaries of the UTF-8 texts, and the subset that falls inside a word.

        Partial words at either end of a chunk are split off, so boundary repair leaves the chunk body intact.
        """
        data = texts.values
        word_bounds = find_word_boundaries(texts)
        hashes = rolling_hash(data[:-1].astype(np.uint32), _HASH_WINDOW)
        splits = np.flatnonzero(hashes <= 0xFFFFFFFF // self.chunk_bytes) + _HASH_WINDOW
        splits = splits[data[splits] & 0xC0 != 0x80]
        splits = splits[np.diff(splits, prepend=-self.min_bytes) >= self.min_bytes]
        word_starts = word_bounds[np.searchsorted(word_bounds, splits, "right") - 1]
        word_ends = word_bounds[np.searchsorted(word_bounds, splits)]
        boundaries = np.sort(
            np.concatenate([texts.bounds, splits, word_starts, word_ends])
        )
        return boundaries[run_start_mask(boundaries)], splits[word_starts != word_ends]

    def bodies(
        self, batches: Iterator[pa.RecordBatch], spelled: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield `owner`, `key` and `size` (or `text` if `spelled`) for each chunk long enough to deduplicate."""
        for batch in split_by_text_size(batches):
            texts = to_utf8_bytes(batch["text"])
            boundaries, _ = self.cuts(texts)
            chunk_indices = np.flatnonzero(np.diff(boundaries) >= _MIN_SHARED_BYTES)
            owners = batch["owner"].take(
                np.searchsorted(texts.bounds, boundaries[chunk_indices], "right") - 1
            )
            chunks = (
                strings_from_bytes(texts.values, boundaries)
                .take(chunk_indices)
                .cast(pa.string())
            )
            extra_columns = (
                {"text": chunks} if spelled else {"size": pc.binary_length(chunks)}
            )
            yield pa.record_batch(
                {"owner": owners, "key": _hash_chunks(chunks), **extra_columns}
            )


def _hash_chunks(chunks: pa.Array) -> pa.Array:
    return pa.array(
        map(xxhash.xxh3_128_digest, to_object_array(chunks.cast(pa.large_binary()))),
        pa.binary(),
    )


def _rows_differ(left: Ragged, right: Ragged) -> np.ndarray:
    differs = left.lengths != right.lengths
    same_length_rows = np.flatnonzero(~differs)
    left = left.take(same_length_rows)
    right = right.take(same_length_rows)
    differs[same_length_rows] = left.sum(left.values != right.values) > 0
    return differs


class ChunkEncoder:
    """Per-task encoder that caches the chunks it has seen, seeded with the `shared_chunks` sent to every task."""

    def __init__(
        self,
        merger: VectorizedBpeMerger,
        chunker: ContentDefinedChunker,
        shared_chunks: pa.Table | None = None,
    ):
        self.chunker = chunker
        self.afresh = make_wordwise_encoder(merger)
        self.delivered = None
        self.chunks = CachingEncoder(self._look_up_or_encode, shared_chunks)

    def __call__(
        self, strings: pa.Array, precomputed: pa.StructArray | None = None
    ) -> Ragged:
        """Encode texts to token ids, reusing the `key` and `ids` of any `precomputed` chunks."""
        texts, self.delivered = to_utf8_bytes(strings), precomputed
        return encode_in_pieces(
            texts, self._repair(texts.values, *self.chunker.cuts(texts)), self.chunks
        )

    def _look_up_or_encode(self, chunks: pa.Array) -> Ragged:
        if not self.delivered:
            return self.afresh(chunks)
        rows = np.full(len(chunks), -1)
        candidates = np.flatnonzero(to_utf8_bytes(chunks).lengths >= _MIN_SHARED_BYTES)
        rows[candidates] = pc.index_in(
            _hash_chunks(chunks.take(candidates)), self.delivered.field("key")
        ).fill_null(-1)
        misses = np.flatnonzero(rows < 0)
        rows[misses] = len(self.delivered) + np.arange(len(misses))
        ids = Ragged.of_arrow(self.delivered.field("ids"))
        return (
            ids.followed_by(self.afresh(chunks.take(misses))) if len(misses) else ids
        ).take(rows)

    def _repair(
        self, data: np.ndarray, boundaries: np.ndarray, mid_word_splits: np.ndarray
    ) -> np.ndarray:
        """Repeatedly drop mid-word splits that change the ids of the adjacent chunks; return the remaining boundaries."""
        unchecked = mid_word_splits
        while len(unchecked):
            indices = np.searchsorted(boundaries, unchecked)
            adjacent = strings_from_bytes(data, boundaries).take(
                np.column_stack([indices - 1, indices]).ravel()
            )
            adjacent_bytes = to_utf8_bytes(adjacent)
            ids = self.chunks(
                pa.concat_arrays(
                    [
                        adjacent,
                        strings_from_bytes(
                            adjacent_bytes.values, adjacent_bytes.bounds[::2].copy()
                        ),
                    ]
                )
            )
            split_bounds = ids.bounds[: len(adjacent) + 1 : 2]
            merged_bounds = ids.bounds[len(adjacent) :]
            mismatched = indices[
                _rows_differ(
                    Ragged(ids.values, split_bounds), Ragged(ids.values, merged_bounds)
                )
            ]
            outer_bounds = np.setdiff1d(
                boundaries[np.concatenate([mismatched - 1, mismatched + 1])],
                boundaries[mismatched],
            )
            boundaries = np.delete(boundaries, mismatched)
            unchecked = np.intersect1d(outer_bounds, mid_word_splits)
        return boundaries


class TokenDecoder:
    """Decodes rows of token ids to text, skipping unknown ids."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )
        self.speller = tokenizer.decoder

    def __call__(self, ids: Ragged) -> pa.Array:
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        tokens = pa.LargeListArray.from_arrays(ids.bounds, self.tokens.take(ids.values))
        if self.speller:
            return pa.array(
                [
                    self.speller.decode(to_object_array(row.values).tolist())
                    for row in tokens
                ],
                pa.string(),
            )
        # If the tokenizer has no decoder, join the tokens with spaces.
        return pc.binary_join(tokens, " ")


def encode_repeated_chunks(
    texts: DataFrame,
    occurrences: DataFrame,
    merger: VectorizedBpeMerger,
    chunker: ContentDefinedChunker,
) -> DataFrame:
    """Materialize `key`, `count`, `size`, `text` and `ids` for each chunk that occurs more than once.

    Chunks are counted by key. Only one document per repeated chunk is then re-chunked to recover its text.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_chunks = make_wordwise_encoder(merger)
        for batch in split_by_text_size(batches):
            yield batch.append_column("ids", encode_chunks(batch["text"]).to_arrow())

    aggregations = (
        count("*").alias("count"),
        F.max("size").alias("size"),
        F.min("owner").alias("owner"),
    )
    repeated_chunks = broadcast_if_small(
        occurrences.groupBy("key").agg(*aggregations).where("count > 1")
    )
    source_texts = texts.join(
        broadcast_if_small(repeated_chunks.select("owner").distinct()), "owner", "semi"
    )
    chunk_texts = source_texts.mapInArrow(
        partial(chunker.bodies, spelled=True), "owner long, key binary, text string"
    )
    distinct_chunks = (
        chunk_texts.join(repeated_chunks, ["key", "owner"])
        .select("key", "count", "size", "text")
        .distinct()
    )
    return store(
        distinct_chunks.mapInArrow(
            encode_partition,
            "key binary, count long, size int, text string, ids array<int>",
        )
    )


def _attach_encoded_chunks(
    texts: DataFrame, occurrences: DataFrame, encoded_chunks: DataFrame
) -> DataFrame:
    """Add a `chunks` column with the `key` and `ids` of each text's encoded chunks. Texts with none need no shuffle."""
    chunk_refs = store(
        occurrences.join(broadcast_if_small(encoded_chunks.select("key")), "key")
        .select("owner", "key")
        .distinct()
    )
    chunks_by_owner = (
        chunk_refs.join(encoded_chunks, "key")
        .groupBy("owner")
        .agg(collect_list(struct("key", "ids")).alias("chunks"))
    )
    owners = broadcast_if_small(chunk_refs.select("owner").distinct())
    matched_texts = texts.join(owners, "owner", "semi").join(chunks_by_owner, "owner")
    return matched_texts.unionByName(
        texts.join(owners, "owner", "anti"), allowMissingColumns=True
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    decoded: bool = False,
    chunk_bytes: int = 256,
    shared_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each document.

    No tokens are added and there is no truncation or padding. Special token strings in the text map to their ids.
    Null or empty text produces no ids. Each input row produces one output row, even if its id is null or duplicated.
    All other columns are ignored, regardless of name.

    Args:
        decoded: Add a `decoded` column with the text that `decode_documents` would return for the ids.
        chunk_bytes: Average chunk size. Does not affect the result.
        shared_bytes: Size budget for the most frequent chunks, which are cached in every task instead of joined.
            Affects neither the result nor how often a chunk is encoded.
    """
    texts = select_clean_texts(docs).withColumn("owner", xxhash64("*"))
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    merger = VectorizedBpeMerger(tokenizer_json)
    chunker = ContentDefinedChunker(tokenizer_json, chunk_bytes)
    decoder = TokenDecoder(tokenizer_json)
    occurrences = store(
        texts.mapInArrow(chunker.bodies, "owner long, key binary, size int")
    )
    repeated_chunks = encode_repeated_chunks(texts, occurrences, merger, chunker)
    is_frequent = col("count") >= find_count_threshold(
        repeated_chunks, "count", shared_bytes, col("size")
    )
    shared_chunks = repeated_chunks.where(is_frequent).select("text", "ids").toArrow()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(merger, chunker, shared_chunks)
        for batch in split_by_text_size(batches, ENCODING_BYTES):
            ids = encoder(batch["text"], batch["chunks"].flatten())
            columns = {"doc_id": batch["doc_id"], "ids": ids.to_arrow()}
            yield pa.record_batch(
                columns | ({"decoded": decoder(ids)} if decoded else {})
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return _attach_encoded_chunks(
        texts, occurrences, repeated_chunks.where(~is_frequent)
    ).mapInArrow(encode_partition, schema)


def decode_documents(encoded_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id` and the decoded `text` for each row of `ids`, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. The row count is preserved.
    """
    decoder = TokenDecoder(read_tokenizer_json(tokenizer_file))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": decoder(Ragged.of_arrow(batch["ids"])),
                }
            )

    ids = array_compact(coalesce(col("ids").cast("array<long>"), array()))
    return encoded_docs.select(col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        decode_partition, "doc_id long, text string"
    )
