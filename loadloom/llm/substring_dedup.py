"""Exact substring deduplication across documents using relative Lempel-Ziv parsing.

Each document is split into reference blocks. A text is parsed greedily against a block, and any factor at least one
window long is a duplicate. Parsing every text against every block would be quadratic and rarely find a match, so:

1. Each window gets an anchor (minimizer): its word n-gram with the lowest hash. Equal windows have equal anchors, and
   adjacent windows usually share one. An index maps each anchor to the earliest block that contains it.
2. Candidate spans, whose anchors occur in an earlier block, are shuffled to that block and parsed against it.
3. A greedy parse can split a duplicate window, so each window that crosses a factor boundary is checked: first against
   the block, then against the other windows missing from it. All copies of such a window are sent to the same block.

Hashes are only used to generate candidates. Matches are verified on the words themselves, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
)

from loadloom.llm.batches import (
    split_by_text_size,
    strings_from_bytes,
    to_object_array,
    to_utf8_bytes,
    rebatch_by_key,
    hash_words,
    find_word_offsets,
)
from loadloom.llm.factoring import ReferenceIndex
from loadloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    rolling_hash,
    run_start_mask,
    expand_spans,
)
from loadloom.llm.tables import broadcast_if_small, store, select_clean_texts

# `version` distinguishes different texts that share a `doc_id`.
_TEXT_KEY = ["doc_id", "version"]
_SOURCE_KEY = ["source_id", "source_version", "source_block"]
_WORDS_PER_CANDIDATE_SPAN = 32
_WINDOWS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Match length and partitioning settings for substring deduplication. Only `window` affects the result.

    Attributes:
        window: Minimum length of a duplicate span, in words.
        block_words: Number of windows that start in each reference block.
        shard_words: Approximate number of words one task parses against a block. Blocks with more candidate words
            are replicated across shards.
        anchor_bits: Number of anchor hash bits stored in the index.
    """

    window: int = 13
    block_words: int = 4096
    shard_words: int = 16_384
    anchor_bits: int = 56

    def __post_init__(self):
        if (
            min(self.window, self.block_words, self.shard_words) < 1
            or not 0 < self.anchor_bits < 64
        ):
            raise ValueError(f"need positive sizes and from 1 to 63 bits: {self}")

    @property
    def anchor_words(self) -> int:
        """Anchor length in words. Shorter anchors give a smaller index but more false positives."""
        return (3 * self.window + 4) // 5


def _compute_anchor_runs(
    parsing: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor and start in the same block."""
    for batch in split_by_text_size(batches):
        word_hashes = hash_words(batch["text"], fold_case=False)
        min_hashes = rolling_hash(word_hashes.values, parsing.anchor_words) >> (
            64 - parsing.anchor_bits
        )
        for _ in range(parsing.window - parsing.anchor_words):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        window_counts = np.maximum(word_hashes.lengths - parsing.window + 1, 0)
        anchors = min_hashes[expand_spans(word_hashes.bounds[:-1], window_counts)].view(
            np.int64
        )
        starts = expand_spans(0, window_counts)
        run_starts = np.flatnonzero(
            run_start_mask(anchors) | (starts % parsing.block_words == 0)
        )
        row_indices = np.repeat(np.arange(len(batch)), window_counts)[run_starts]
        span_cols = {
            "start": starts[run_starts],
            "windows": np.diff(run_starts, append=len(starts)),
        }
        key_cols = {name: batch[name].take(row_indices) for name in _TEXT_KEY}
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                **key_cols,
                **{k: v.astype(np.int32) for k, v in span_cols.items()},
            }
        )


def _merge_overlapping_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` intervals for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = runs_df.withColumn(
        "opens", when(coalesce(prev_max_end < col("start"), lit(True)), col("start"))
    )
    filled_df = flagged_df.withColumn("start", F.max("opens").over(window_spec))
    return filled_df.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def _find_candidate_spans(texts: DataFrame, parsing: SubstringDedupConfig) -> DataFrame:
    """Find the `[start, end)` word spans whose anchors all first occur in the same other block."""
    schema = "anchor long, doc_id long, version int, start int, windows int"
    anchors_df = store(texts.mapInArrow(partial(_compute_anchor_runs, parsing), schema))
    anchors_df = anchors_df.withColumn(
        "block", expr(f"int(start div {parsing.block_words})")
    )
    # Pack version and block into one long to allow hash aggregation. Any block of the earliest document is valid.
    packed_block = min_by(
        shiftleft(col("version").cast("long"), 32) + col("block"), "doc_id"
    ).alias("place")
    index_df = anchors_df.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"), packed_block, count("*").alias("count")
    )
    unpack_exprs = (
        "int(shiftright(place, 32)) AS source_version",
        f"int(place & {2**32 - 1}) AS source_block",
    )
    shared_anchors_df = broadcast_if_small(
        index_df.where("count > 1").selectExpr("anchor", "source_id", *unpack_exprs)
    )
    is_source = (
        "doc_id = source_id AND version = source_version AND block = source_block"
    )
    hits_df = (
        anchors_df.join(shared_anchors_df, "anchor")
        .where(f"NOT ({is_source})")
        .withColumn("end", expr("start + windows"))
    )
    runs_df = _merge_overlapping_runs(hits_df, [*_TEXT_KEY, "block", *_SOURCE_KEY])
    return runs_df.withColumn("end", col("end") + parsing.window - 1).drop("block")


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode `pieces` into one row per piece, with the substring it covers as `text`."""
    for batch in split_by_text_size(batches):
        text_bytes, pieces, row_indices = (
            to_utf8_bytes(batch["text"]),
            batch["pieces"].flatten(),
            pc.list_parent_indices(batch["pieces"]),
        )
        word_starts, word_ends = find_word_offsets(text_bytes)
        first_words = word_starts.bounds[row_indices]
        word_counts = word_starts.lengths[row_indices]
        byte_starts = word_starts.values[first_words + pieces.field("start")]
        byte_lengths = (
            word_ends[first_words + np.minimum(pieces.field("end"), word_counts) - 1]
            - byte_starts
        )
        text = strings_from_bytes(
            text_bytes.values[expand_spans(byte_starts, byte_lengths)],
            lengths_to_bounds(byte_lengths),
        ).cast(pa.string())
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in _TEXT_KEY},
                "piece": pieces,
                "text": text,
            }
        )


def _with_their_blocks(
    texts: DataFrame, stretches: DataFrame, parsing: SubstringDedupConfig
) -> DataFrame:
    """Shard the candidate spans with their `text`. Each shard starts with its reference block, flagged `is_source`."""
    total_weight = F.sum(col("end") - col("start") + _WORDS_PER_CANDIDATE_SPAN)
    blocks_df = store(
        stretches.groupBy(*_SOURCE_KEY).agg(
            ceil(total_weight / parsing.shard_words).cast("int").alias("shards")
        )
    )
    shard_id = pmod(F.hash(*_TEXT_KEY, "start"), coalesce("shards", lit(1)))
    sharded_df = stretches.join(
        broadcast_if_small(blocks_df.where("shards > 1")), _SOURCE_KEY, "left"
    )
    sharded_df = sharded_df.withColumns(
        {"shard": shard_id, "is_source": lit(False)}
    ).drop("shards")
    block_start = col("source_block") * parsing.block_words
    span_cols = {
        "start": block_start,
        "end": block_start + parsing.block_words + parsing.window - 1,
    }
    key_cols = {"doc_id": col("source_id"), "version": col("source_version")}
    sources_df = blocks_df.withColumns(
        {**key_cols, **span_cols, "shard": col("shards") - 1, "is_source": lit(True)}
    )

    piece = struct(*_SOURCE_KEY, "shard", "is_source", "start", "end").alias("piece")
    spans_df = sharded_df.unionByName(sources_df.drop("shards")).select(
        *_TEXT_KEY, piece
    )
    # About half of all texts are needed, so this side is too large to broadcast in a real corpus.
    spans_by_text_df = spans_df.groupBy(*_TEXT_KEY).agg(
        collect_list("piece").alias("pieces")
    )
    pieces_df = texts.join(spans_by_text_df, _TEXT_KEY).mapInArrow(
        _extract_pieces, spans_df.schema.toNullable().add("text", "string")
    )
    target_shards = sequence(when(col("is_source"), 0).otherwise(col("shard")), "shard")
    exploded_df = pieces_df.select(*_TEXT_KEY, "piece.*", "text").withColumn(
        "shard", explode(target_shards)
    )
    return exploded_df.repartition(*_SOURCE_KEY, "shard").sortWithinPartitions(
        *_SOURCE_KEY, "shard", desc("is_source")
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is True at positions covered by at least one span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _match_candidate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the spans of each candidate that match its reference block, and the `words` of each unmatched window."""
    for batch, is_shard_start in rebatch_by_key(batches, *_SOURCE_KEY, "shard"):
        word_lists = pc.ascii_split_whitespace(batch["text"])
        words, word_counts = word_lists.flatten(), word_lists.value_lengths().to_numpy()
        # Give each shard distinct word ids so that one suffix array can index all blocks in the batch.
        word_ids, _ = pd.factorize(
            np.cumsum(is_shard_start).repeat(word_counts) * len(words)
            + words.dictionary_encode().indices
        )
        pieces = Ragged(
            np.insert(word_ids, np.cumsum(word_counts), -1 - np.arange(len(batch))),
            lengths_to_bounds(word_counts + 1),
        )
        reference = ReferenceIndex(pieces.take(np.flatnonzero(is_shard_start)).values)
        candidate_rows = np.flatnonzero(~to_object_array(batch["is_source"]))

        starts, lengths = reference.factor(
            pieces.values,
            pieces.bounds[candidate_rows],
            pieces.bounds[candidate_rows] + word_counts[candidate_rows],
        )
        starts, lengths = starts[lengths >= window], lengths[lengths >= window]
        window_starts = expand_spans(
            pieces.bounds[candidate_rows], word_counts[candidate_rows] - window + 1
        )
        boundary_windows = window_starts[
            ~_coverage_mask(starts, starts + lengths - window + 1, len(pieces.values))[
                window_starts
            ]
        ]
        match_lengths = reference.longest_matches(pieces.values, boundary_windows)

        def build_span_batch(
            offsets: np.ndarray, lengths: np.ndarray, include_words: bool = False
        ) -> pa.RecordBatch:
            row_indices = np.searchsorted(pieces.bounds, offsets, "right") - 1
            start = (
                batch["start"].to_numpy()[row_indices]
                + offsets
                - pieces.bounds[row_indices]
            )
            text = pa.nulls(len(offsets), pa.string())
            if include_words:
                span_words = pa.ListArray.from_arrays(
                    lengths_to_bounds(lengths),
                    words.take(expand_spans(offsets - row_indices, lengths)),
                )
                text = pc.binary_join(span_words, " ")
            key_cols = {
                name: batch[name].take(row_indices)
                for name in (*_TEXT_KEY, "source_id")
            }
            return pa.record_batch(
                {**key_cols, "start": start, "end": start + lengths, "words": text}
            )

        yield build_span_batch(
            np.append(starts, boundary_windows[match_lengths >= window]),
            np.append(lengths, match_lengths[match_lengths >= window]),
        )
        unmatched = boundary_windows[match_lengths < window]
        for chunk in np.split(
            unmatched, range(_WINDOWS_PER_BATCH, len(unmatched), _WINDOWS_PER_BATCH)
        ):
            yield build_span_batch(
                chunk, np.full(len(chunk), window), include_words=True
            )


def _get_versioned_texts(docs_df: DataFrame) -> DataFrame:
    return select_clean_texts(docs_df).withColumn("version", F.hash("text"))


def find_duplicate_spans(
    docs_df: DataFrame, parsing: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Find spans of at least `window` words that also occur in a document with a smaller id (`source_id`).

    Each row has `doc_id`, a hash of the text as `version`, and the span's zero-based `start` and `end` word offsets.
    Spans may overlap or repeat; their union covers exactly the duplicate windows. See `remove_duplicate_spans` for
    the remaining matching rules.
    """
    texts = _get_versioned_texts(docs_df).where("doc_id IS NOT NULL")
    shards_df = _with_their_blocks(
        texts, store(_find_candidate_spans(texts, parsing)), parsing
    )
    schema = (
        "doc_id long, version int, source_id long, start long, end long, words string"
    )
    parsed_df = store(
        shards_df.mapInArrow(partial(_match_candidate_spans, parsing.window), schema)
    )
    unmatched_df = parsed_df.where("words IS NOT NULL").drop("source_id")
    id_ranges_df = unmatched_df.groupBy("words").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    fallback_matches_df = unmatched_df.join(
        broadcast_if_small(id_ranges_df.where("source_id < last_id").drop("last_id")),
        "words",
    )
    return (
        parsed_df.where("words IS NULL")
        .unionByName(fallback_matches_df)
        .where("source_id < doc_id")
        .drop("words")
    )


def _strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        text_bytes, removed_spans = to_utf8_bytes(batch["text"]), batch["removed"]
        word_starts, _ = find_word_offsets(text_bytes)
        row_indices = pc.list_parent_indices(removed_spans).to_numpy()
        start, end = (
            word_starts.bounds[row_indices] + removed_spans.flatten().field(name)
            for name in ("start", "end")
        )
        is_text_end = end == word_starts.bounds[row_indices + 1]
        byte_ends = np.where(
            is_text_end,
            text_bytes.bounds[row_indices + 1],
            word_starts.values.take(end, mode="clip"),
        )
        keep_mask = np.ones(len(text_bytes.values), bool)
        keep_mask[
            expand_spans(
                word_starts.values[start], byte_ends - word_starts.values[start]
            )
        ] = False
        remaining_bytes = text_bytes.where(keep_mask)
        text = strings_from_bytes(remaining_bytes.values, remaining_bytes.bounds).cast(
            pa.string()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                "n_words": word_starts.lengths,
                "removed": removed_spans,
            }
        )


def remove_duplicate_spans(
    docs_df: DataFrame, parsing: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, not the deduplicated text, and repetition within a single document is kept. The result has `doc_id`, the
    remaining `text`, the original word count `n_words`, and the `removed` spans as zero-based `start` and `end` word
    offsets. Each word is removed with its trailing whitespace; all other whitespace is preserved.

    Null text is treated as empty, and texts shorter than a window are unchanged. Each input row produces one output
    row. Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. A task loads a long text in full only to slice it; it is indexed and parsed block by block. Empty input
    gives an empty result. Extra columns are ignored regardless of name.
    """
    grouped_spans = _merge_overlapping_runs(
        find_duplicate_spans(docs_df, parsing), _TEXT_KEY
    ).groupBy(*_TEXT_KEY)
    removed_spans_df = broadcast_if_small(
        grouped_spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed")
        )
    )
    annotated_df = (
        _get_versioned_texts(docs_df)
        .join(removed_spans_df, _TEXT_KEY, "left")
        .withColumn("removed", coalesce("removed", array()))
    )
    schema = "doc_id long, text string, n_words long, removed array<struct<start: long, end: long>>"
    return annotated_df.mapInArrow(_strip_spans, schema)
