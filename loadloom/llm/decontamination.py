"""Detect benchmark passages in documents using approximate string matching.

By the q-gram lemma, a text within k edits of an m-character passage shares at least m + 1 - q(k + 1) of its q-grams,
and these lie on k + 1 adjacent diagonals of the alignment matrix. Counting shared q-grams per diagonal band, in a
sliding window over the item, therefore prunes nearly all candidates with no false negatives. The remaining windows
are verified by alignment. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches
over a given length" (2006).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from loadloom.llm.batches import split_by_text_size, buffer_batches, to_object_array
from loadloom.llm.ragged import (
    lengths_to_bounds,
    rolling_hash,
    slice_by_weight,
    expand_spans,
)
from loadloom.llm.tables import broadcast_if_small, store, select_clean_texts
from loadloom.sources.named_files import NamedFiles
from loadloom.sources.scratch import new_scratch_path

_SPACE = ord(" ")
_MATCH_COLUMNS = ("doc_id", "item_id", "start", "end", "edits", "n_bytes")
# Limit the size of intermediate arrays, even for highly repetitive texts and passages.
_HITS_PER_BATCH = 1 << 20
_QGRAMS_PER_BATCH = 1 << 16
_PASSAGES_PER_BATCH = 4096
# Buffer enough text that search time far outweighs the cost of re-indexing a block of items.
_BUFFER_BYTES = 32 << 20


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item. Case, punctuation and spacing are always ignored.

    Attributes:
        passage_chars: Passage length. Any substring of this length identifies an item, regardless of its offset. A
            shorter item is treated as a single passage.
        min_bytes: Passages with fewer UTF-8 bytes, such as a lone "yes", are reported but considered coincidental.
        error_rate: Maximum insertions, deletions and substitutions, as a fraction of the passage length.
        q: The q-gram length. A shorter item is treated as a single q-gram and must match exactly.
    """

    passage_chars: int = 70
    min_bytes: int = 12
    error_rate: float = 0.08
    q: int = 10

    def __post_init__(self):
        if (
            not 0 < self.q <= self.passage_chars
            or not 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError("need 0 < q <= passage_chars and 0 <= error_rate < 1 / q")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each passage length, capped so that at least one q-gram stays intact."""
        return np.minimum(
            np.floor(lengths * self.error_rate + 1e-9).astype(int),
            lengths // self.q - 1,
        )


def _normalize_char(character: str) -> str:
    return character.lower()[0] if character.isalnum() else " "


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _NormalizedTexts:
    """Concatenated, normalized texts with spaces collapsed, separated by `padding` zeros that never match."""

    def __init__(self, texts: Sequence[str], padding: int):
        self.lengths = np.fromiter(map(len, texts), int)
        padding_starts = lengths_to_bounds(self.lengths + padding)
        self.starts = padding_starts[:-1] + padding
        code_points = _to_code_points((" " * padding).join(["", *texts, ""])).astype(
            np.intp
        )
        lookup = np.bincount(code_points).astype(np.uint32)
        distinct_codes = np.flatnonzero(lookup)
        lookup[distinct_codes] = [
            ord(_normalize_char(chr(code))) for code in distinct_codes
        ]
        symbols = lookup[code_points]
        symbols[padding_starts[:, None] + np.arange(padding)] = 0
        is_space = symbols == _SPACE
        self.origins = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        self.symbols = symbols[self.origins]

    def locate(self, start: int, end: int) -> tuple[int, int, int]:
        """Map a span of normalized symbols to its text's row index and its start and end in the original text."""
        first, middle, last = self.origins.take(
            [start, (start + end) // 2, end - 1], mode="clip"
        )
        row = np.searchsorted(self.starts, middle, "right") - 1
        return (
            row,
            max(first - self.starts[row], 0),
            min(last + 1 - self.starts[row], self.lengths[row]),
        )


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping (edits, item, start, end) rows, keeping the minimum edit count."""
    if not len(matches):
        return matches
    edits, items, starts, ends = matches[np.lexsort((matches[:, 2], matches[:, 1]))].T
    shifts = items * (ends.max() - starts.min() + 1)
    run_starts = np.flatnonzero(
        np.append(
            True, (shifts + starts)[1:] >= np.maximum.accumulate(shifts + ends)[:-1]
        )
    )
    min_edits = np.minimum.reduceat(edits, run_starts)
    max_ends = np.maximum.reduceat(ends, run_starts)
    return np.column_stack([min_edits, items[run_starts], starts[run_starts], max_ends])


class _QGramIndex:
    """An inverted q-gram index over one block of complete benchmark items."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        self.q = tolerance.q
        self.lengths = np.fromiter(map(len, items), int)
        self.starts = lengths_to_bounds(self.lengths)[:-1]
        self.symbols = _to_code_points("".join(items))
        self.passage_chars = np.minimum(self.lengths, tolerance.passage_chars)
        self.budgets = tolerance.edit_budget(self.passage_chars)
        self.needed = self.passage_chars + 1 - self.q * (self.budgets + 1)
        # Bands are two steps wide and start at every step, so every alignment fits entirely within one band.
        self.step = int(self.budgets.max()) + 1

        counts = self.lengths - self.q + 1
        self.grams_in_order = rolling_hash(self.symbols, self.q)
        grams = self.grams_in_order[expand_spans(self.starts, counts)]
        order = np.argsort(grams)
        self.owners = np.repeat(np.arange(len(items)), counts)[order]
        self.offsets = expand_spans(0, counts)[order]
        self.grams, self.firsts, self.counts = np.unique(
            grams[order], return_index=True, return_counts=True
        )
        self.shift = 32 - min(len(self.grams).bit_length() + 5, 24)
        self.present = np.zeros(1 << (32 - self.shift), bool)
        self.present[self.grams >> self.shift] = True

    def promising_bands(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item and first diagonal of each candidate band that meets the q-gram lemma's threshold."""
        n_items = len(self.lengths)
        positions = np.flatnonzero(self.present.take(grams >> self.shift))
        gram_ids = np.searchsorted(self.grams[:-1], grams[positions])
        counts = np.where(
            self.grams[gram_ids] == grams[positions], self.counts[gram_ids], 0
        )
        partial_counts = [np.zeros((2, 0), int)]
        for chunk in slice_by_weight(counts, _HITS_PER_BATCH):
            hits = expand_spans(self.firsts[gram_ids[chunk]], counts[chunk])
            diagonals = np.repeat(positions[chunk], counts[chunk]) - self.offsets[hits]
            step_keys, hit_counts = np.unique(
                diagonals // self.step * n_items + self.owners[hits], return_counts=True
            )
            partial_counts += [
                (step_keys, hit_counts),
                (step_keys - n_items, hit_counts),
            ]
        band_keys, hit_counts = np.concatenate(partial_counts, axis=1)
        bands, inverse = np.unique(band_keys, return_inverse=True)
        bands = bands[np.bincount(inverse, hit_counts) >= self.needed[bands % n_items]]
        return bands % n_items, bands // n_items * self.step

    def promising_passages(
        self, grams: np.ndarray, items: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (item, offset, first diagonal) for each passage in these bands that meets the threshold by itself."""
        counts = self.lengths[items] - self.q + 1
        items = np.repeat(items, counts)
        offsets = expand_spans(0, counts)
        positions = expand_spans(diagonals, counts)
        item_grams = self.grams_in_order[self.starts[items] + offsets]
        hit_masks = [
            grams.take(positions + shift, mode="clip") == item_grams
            for shift in range(2 * self.step)
        ]
        prefix_sums = lengths_to_bounds(np.any(hit_masks, axis=0))
        lengths = self.passage_chars[items]
        rows = np.flatnonzero(offsets + lengths <= self.lengths[items])
        rows = rows[
            prefix_sums[rows + lengths[rows] - self.q + 1] - prefix_sums[rows]
            >= self.needed[items[rows]]
        ]
        return np.column_stack([items[rows], offsets[rows], positions[rows]])

    def align(
        self,
        symbols: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return (edits, item, start, end) for each passage whose best banded alignment is within the edit budget.

        Each cell encodes `edits * width + starting diagonal`, so a single minimum yields both values.
        """
        width = np.int32(2 * self.step)
        lengths = self.passage_chars[items]
        starts = self.starts[items] + offsets
        text = symbols.take(
            diagonals + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(items), axis=1)
        for row in range(lengths.max()):
            item_symbols = self.symbols.take(starts + row, mode="clip")
            next_cells = cells + width * (text[row : row + width] != item_symbols)
            next_cells[:-1] = np.minimum(next_cells[:-1], cells[1:] + width)
            for col in range(1, width):
                np.minimum(
                    next_cells[col], next_cells[col - 1] + width, out=next_cells[col]
                )
            np.copyto(cells, next_cells, where=row < lengths)
        edits, start_cols = np.divmod(cells.min(axis=0), width)
        alignments = np.column_stack(
            [
                edits,
                items,
                diagonals + start_cols,
                diagonals + cells.argmin(axis=0) + lengths,
            ]
        )
        return alignments[edits <= self.budgets[items]]

    def search(self, symbols: np.ndarray) -> np.ndarray:
        """Return an (edits, item, start, end) row for each span covered by an item's matching passages."""
        grams = rolling_hash(symbols, self.q)
        matches = [np.zeros((0, 4), int)]
        items, diagonals = self.promising_bands(grams)
        for band_chunk in slice_by_weight(self.lengths[items], _QGRAMS_PER_BATCH):
            passages = self.promising_passages(
                grams, items[band_chunk], diagonals[band_chunk]
            )
            for passage_chunk in slice_by_weight(
                np.ones(len(passages), int), _PASSAGES_PER_BATCH
            ):
                matches.append(
                    _merge_overlaps(self.align(symbols, *passages[passage_chunk].T))
                )
        return _merge_overlaps(np.concatenate(matches))


def _normalize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        texts = [
            " ".join("".join(map(_normalize_char, item)).split())
            for item in to_object_array(batch["text"])
        ]
        yield pa.record_batch({"item_id": batch["doc_id"], "text": texts})


class _BenchmarkBlock:
    """A block of benchmark items small enough for one task to index in memory."""

    def __init__(self, files: NamedFiles, name: str, tolerance: MatchTolerance):
        with files.read(name) as stream:
            items = pa.ipc.open_stream(stream).read_all()
        gram_lengths = np.minimum(pc.utf8_length(items["text"]), tolerance.q)
        self.indexes = []
        for q in np.unique(gram_lengths).tolist():
            ids, texts = (
                column.combine_chunks()
                for column in items.filter(gram_lengths == q).columns
            )
            n_bytes = pc.binary_length(
                pc.utf8_slice_codeunits(texts, 0, tolerance.passage_chars)
            ).cast(pa.int64())
            self.indexes.append(
                (_QGramIndex(texts.to_pylist(), replace(tolerance, q=q)), ids, n_bytes)
            )

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # A span extends less than one step past its text, so two steps of padding prevent overlaps between texts.
        texts = _NormalizedTexts(
            to_object_array(batch["text"]),
            2 * max(index.step for index, *_ in self.indexes),
        )
        for index, ids, n_bytes in self.indexes:
            matches = [
                (*texts.locate(*span), item, edits)
                for edits, item, *span in index.search(texts.symbols)
            ]
            if matches:
                rows, starts, ends, items, edits = np.array(matches).T
                columns = [
                    batch["doc_id"].take(rows),
                    ids.take(items),
                    starts,
                    ends,
                    edits,
                    n_bytes.take(items),
                ]
                yield pa.record_batch(columns, _MATCH_COLUMNS)


def _write_benchmark_blocks(
    benchmark: DataFrame, files: NamedFiles, block_chars: int
) -> list[str]:
    """Hash-partition the normalized items into files of about `block_chars` characters and return the file names."""

    def write_block(block: pa.Table) -> pa.Table:
        name = block["name"][0].as_py()
        block_items = block.select(["item_id", "text"])
        with files.write(name) as stream, pa.ipc.new_stream(
            stream, block_items.schema
        ) as writer:
            writer.write_table(block_items)
        return pa.table({"name": [name]})

    items = select_clean_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    items = store(
        items.mapInArrow(_normalize_items, "item_id long, text string")
        .where("text != ''")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars
    )
    bucketed = items.withColumn(
        "name", pmod(xxhash64("item_id", "text"), lit(n_blocks)).cast("string")
    )
    return sorted(
        row.name
        for row in bucketed.groupBy("name")
        .applyInArrow(write_block, "name string")
        .collect()
    )


def _scan(
    files: NamedFiles,
    names: Sequence[str],
    tolerance: MatchTolerance,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match buffered batches against every block, reversing the block order each pass to reuse the cached block."""
    block_cache: dict[str, _BenchmarkBlock] = {}
    for buffered in buffer_batches(
        split_by_text_size(batches), _BUFFER_BYTES if len(names) > 1 else 0
    ):
        for name in names:
            if name not in block_cache:
                block_cache.clear()
                block_cache[name] = _BenchmarkBlock(files, name, tolerance)
            for batch in buffered:
                yield from block_cache[name].matches(batch)
        names = names[::-1]


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Return one row per document span that matches a passage of a benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the span's `start` and `end` as zero-based code point offsets in the original
    text, the minimum `edits` across its passages, and `n_bytes`, the size of the item's first normalized passage.
    Overlapping passages of an item are merged into one span. Documents are read once regardless of benchmark size and
    are never shuffled. Items are written to the shared folder in blocks of about `block_passages` passage lengths.
    Each task loads one block at a time, so memory is bounded while runtime grows with the number of blocks.

    Every item containing a letter or digit is searched for, however short. Null and empty texts never match, and null
    ids are preserved. Duplicate documents produce duplicate rows, duplicate items are deduplicated, and distinct items
    with the same text are all reported. Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    files = NamedFiles(spark, new_scratch_path(spark), create=True)
    names = _write_benchmark_blocks(
        benchmark, files, block_passages * tolerance.passage_chars
    )
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    return store(
        select_clean_texts(docs).mapInArrow(
            partial(_scan, files, names, tolerance), schema
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per document with `doc_id`, `contaminated`, the matched `item_ids` and the minimum `edits`.

    `n_bytes` is the size of the longest matched passage, and a document is contaminated if it is at least
    `tolerance.min_bytes`. Rows with the same id, including null, are evaluated together. See
    `find_contaminated_passages` for the matching rules.
    """
    matches = find_contaminated_passages(docs, benchmark, tolerance).groupBy(
        F.col("doc_id").alias("matched_id")
    )
    items = sort_array(collect_set("item_id")).alias("items")
    summary = broadcast_if_small(
        matches.agg(
            items, F.min("edits").alias("edits"), F.max("n_bytes").alias("n_bytes")
        )
    )
    joined = select_clean_texts(docs).join(
        summary, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left"
    )
    return joined.select(
        "doc_id",
        coalesce(F.col("n_bytes") >= tolerance.min_bytes, lit(False)).alias(
            "contaminated"
        ),
        coalesce("items", array()).alias("item_ids"),
        "edits",
        "n_bytes",
    )
