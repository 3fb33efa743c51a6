"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

1. Count repeated words and shingles to order all shingles by ascending frequency.
2. Reduce each document to the prefix of its ordered set, and deduplicate identical sets to one representative.
3. Assign documents that share a prefix shingle to one hub, a candidate bucket keyed by their smallest document id.
   Near-duplicates share most of their prefixes, so a document is shuffled to a few hubs rather than once per shingle.
4. Split hubs that are too large for one task into tiles (pairs of blocks). `set_join` joins each tile and emits only
   a spanning forest and per-document link counts, never the matching pairs.
5. Merge the forests into connected components.

Counting links requires every tile of a hub, and the tile count is quadratic in hub size. Components need fewer: a tree
of tiles connects most of a hub, and only the sets outside its largest component are then compared with all others.

Shingles are compared by hashes of at least 52 bits. A 20,000-word document has a 1 in 20 million chance of a collision.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadloom.llm.batches import (
    COUNTING_BYTES,
    split_by_text_size,
    rebatch_by_key,
    hash_words,
)
from loadloom.llm.components import connected_components
from loadloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    rolling_hash,
    run_start_mask,
    slice_by_weight,
    expand_spans,
)
from loadloom.llm.set_join import SetSimilarityJoin, JaccardThreshold
from loadloom.llm.tables import (
    find_count_threshold,
    broadcast_if_small,
    store,
    select_clean_texts,
)

# Token bit layout, from high to low: shingle frequency level, mean word frequency level, shingle hash.
_HASH_BITS, _WORD_BITS = 52, 6
_COMMON_TOKEN_FLAG = 1 << (_HASH_BITS + _WORD_BITS)
# These control shingle ordering, which affects performance only. Any ordering gives the same result.
_MIN_REPEATS, _MAX_COMMON = 8, 1_000_000
_NO_HUB = np.iinfo(np.int64).max
_TILE_KEY = ("hub", "low", "high")
_TEXT_KEY = ["doc_id", "text_hash"]
_OVERHEAD_PER_SET, _SETS_WORTH_A_BLOCK = 64, 100
_SHINGLE_BATCH_SIZE = 200_000
_BRANCHING_FACTOR = 16


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _build_shingle_windows(words: Ragged, width: int) -> tuple[np.ndarray, Ragged]:
    """Return the flattened words, with short texts padded to one shingle, and each text's shingle start offsets."""
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    padded = np.insert(
        words.values, words.bounds[1:].repeat(lengths - words.lengths), 0
    )
    counts = np.maximum(lengths - width + 1, 0)
    return padded, Ragged(
        expand_spans(lengths_to_bounds(lengths)[:-1], counts), lengths_to_bounds(counts)
    )


def _count_repeated_keys(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the words and shingles that repeat within a batch, recording each shingle's smallest document id."""
    for batch in split_by_text_size(batches, COUNTING_BYTES):
        batch = batch.take(
            np.unique(batch["text"].dictionary_encode().indices, return_index=True)[1]
        )
        words, starts = _build_shingle_windows(hash_words(batch["text"]), width)
        keys, counts = np.unique(_truncate_hashes(words), return_counts=True)
        yield pa.record_batch(
            {"key": keys, "count": counts, "hub": np.full_like(keys, _NO_HUB)}
        ).filter(counts > 1)
        sets = Ragged(
            _truncate_hashes(rolling_hash(words, width))[starts.values], starts.bounds
        ).distinct()
        order = np.argsort(sets.values)
        run_starts = np.flatnonzero(run_start_mask(sets.values[order]))
        counts = np.diff(run_starts, append=len(order))
        hubs = np.minimum.reduceat(
            batch["doc_id"].to_numpy().repeat(sets.lengths)[order], run_starts
        )
        yield pa.record_batch(
            {"key": sets.values[order[run_starts]], "count": counts, "hub": hubs}
        ).filter(counts > 1)


def _find_frequent_keys(texts: DataFrame, width: int) -> pa.Table:
    """Return the `count` and `hub` of the most frequent words and shingles, up to `_MAX_COMMON` keys."""
    batch_counts = texts.dropna().mapInArrow(
        partial(_count_repeated_keys, width), "key long, count long, hub long"
    )
    totals = batch_counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.min("hub").alias("hub")
    )
    totals = store(totals.where(col("count") >= _MIN_REPEATS))
    return totals.where(
        col("count") >= find_count_threshold(totals, "count", _MAX_COMMON)
    ).toArrow()


class _Shingler:
    """Converts texts to sets of shingle tokens that sort by ascending frequency."""

    def __init__(self, common: pa.Table, width: int):
        self.width = width
        self.keys = pd.Index(common["key"].to_numpy())
        # `get_indexer` returns -1 for unknown keys, so append the default as the last element.
        self.levels = np.append(np.log2(common["count"].to_numpy()).astype(int), 0)
        self.hubs = np.append(common["hub"].to_numpy(), _NO_HUB)

    def sets(self, texts: pa.Array) -> Ragged:
        words, starts = _build_shingle_windows(hash_words(texts), self.width)
        hashes = _truncate_hashes(rolling_hash(words, self.width))[starts.values]
        level_cumsum = lengths_to_bounds(
            self.levels[self.keys.get_indexer(_truncate_hashes(words))]
        )
        word_levels = (
            level_cumsum[starts.values + self.width] - level_cumsum[starts.values]
        ) // self.width
        shingle_levels = np.minimum(
            self.levels[self.keys.get_indexer(hashes)], _NO_HUB // _COMMON_TOKEN_FLAG
        )
        return Ragged(
            shingle_levels * _COMMON_TOKEN_FLAG + (word_levels << _HASH_BITS) + hashes,
            starts.bounds,
        ).distinct()

    def hubs_of(self, common: Ragged) -> Ragged:
        return Ragged(
            self.hubs[self.keys.get_indexer(common.values % (1 << _HASH_BITS))],
            common.bounds,
        )


def _compute_signatures(
    shingler: _Shingler, threshold: JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        sets = shingler.sets(batch["text"])
        prefixes = threshold.prefixes(sets)
        common = prefixes.where(prefixes.values >= _COMMON_TOKEN_FLAG)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(row) for row in sets], pa.binary()
                ),
                "size": sets.lengths,
                "witnesses": threshold.witnesses(
                    threshold.smallest_partner(sets.lengths)
                ),
                "rare": prefixes.where(prefixes.values < _COMMON_TOKEN_FLAG).to_arrow(),
                "common": common.to_arrow(),
                "hubs": shingler.hubs_of(common).to_arrow(),
            }
        )


_SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, digest binary, size long, witnesses long,"
    " rare array<long>, common array<long>, hubs array<long>"
)


def _find_shared_prefix_tokens(
    signatures: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each prefix `token` that may be shared, with its `hub` if it could be a similar pair's first match.

    Posting lists are never collected. Common tokens already have a hub, and the rest are pre-aggregated within each
    task, since a token spread thinly across batches can still have a long posting list. Such a token needs a hub only
    if two of its sets have compatible sizes.
    """
    postings = signatures.select(
        "doc_id", "size", "witnesses", posexplode("rare").alias("position", "token")
    )
    max_partner_size = expr(
        f"(size - position) * {threshold.part + threshold.whole} DIV {threshold.part} - size"
    )
    num_postings = count("*")
    sizes_compatible = F.max("size") <= F.min(max_partner_size)
    min_size = when(sizes_compatible | (num_postings > 2), F.min("size")).alias(
        "reach_needed"
    )
    token_stats = postings.groupBy("token").agg(
        F.min("doc_id").alias("first"), min_size, num_postings.alias("listed")
    )
    shared_tokens = store(token_stats.where("listed > 1").drop("listed")).hint(
        "shuffle_hash"
    )
    hub = when(max_partner_size >= col("reach_needed"), col("first")).alias("hub")
    rare_tokens = postings.join(shared_tokens, "token").select(
        "doc_id", "witnesses", "token", hub
    )
    return rare_tokens.union(
        signatures.select("doc_id", "witnesses", inline(arrays_zip("common", "hubs")))
    )


def _assign_hub_members(
    signatures: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per candidate set and `hub`, with the prefix tokens assigned to that hub in `owned`.

    Sets with fewer shared prefix tokens than a match requires (`witnesses`) overlap only by chance and are pruned.
    """
    shared_tokens = (
        _find_shared_prefix_tokens(signatures, threshold)
        .repartition("doc_id")
        .groupBy("doc_id", "hub")
    )
    by_hub = shared_tokens.agg(
        collect_set("token").alias("owned"), F.min("witnesses").alias("witnesses")
    )
    is_candidate = F.sum(size("owned")).over(Window.partitionBy("doc_id")) >= col(
        "witnesses"
    )
    members = by_hub.select(
        "doc_id", when(is_candidate, col("hub")).alias("hub"), "owned"
    ).dropna()
    return members.join(
        signatures.select(*_TEXT_KEY, "digest", "size", "copies"), "doc_id"
    )


def _build_spanning_forest(
    join: SetSimilarityJoin, ids: np.ndarray, copy_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's root (the smallest connected id) and number of linked documents within a tile."""
    root_indices = np.arange(len(ids))
    link_counts = np.zeros(len(ids), int)
    for row, matches in join.answers():
        link_counts[row] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[row]
        roots = np.append(root_indices[matches], root_indices[row])
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[roots] = True
        root_indices[merge_mask[root_indices]] = roots[ids[roots].argmin()]
    return ids[root_indices], link_counts


def _join_tiles(
    shingler: _Shingler, threshold: JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, is_tile_start in rebatch_by_key(batches, *_TILE_KEY):
        ids, copy_counts, blocks, low, high, sizes = (
            batch[name].to_numpy()
            for name in ("doc_id", "copies", "block", "low", "high", "size")
        )
        hub_tokens = Ragged(
            batch["owned"].values.to_numpy(), batch["owned"].offsets.to_numpy()
        )
        bounds = np.append(np.flatnonzero(is_tile_start), len(batch))
        roots = ids.copy()
        link_counts = np.zeros_like(ids)
        for chunk in slice_by_weight(
            np.add.reduceat(sizes, bounds[:-1]), _SHINGLE_BATCH_SIZE
        ):
            offset = bounds[chunk.start]
            sets = shingler.sets(batch["text"][offset : bounds[chunk.stop]])
            for start, stop in zip(bounds[chunk], bounds[1:][chunk]):
                if stop - start > 1:
                    tile = slice(start, stop)
                    tokens = hub_tokens.values[
                        hub_tokens.bounds[start] : hub_tokens.bounds[stop]
                    ]
                    sides = None if low[start] == high[start] else blocks[tile]
                    join = SetSimilarityJoin(
                        sets.take(np.arange(start, stop) - offset),
                        tokens,
                        threshold,
                        sides,
                    )
                    roots[tile], link_counts[tile] = _build_spanning_forest(
                        join, ids[tile], copy_counts[tile]
                    )
        forest = pa.record_batch(
            {
                "digest": batch["digest"],
                "doc_id": ids,
                "root": roots,
                "links": link_counts,
            }
        )
        yield forest.filter(link_counts > 0)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "doc_id")
    )


class _HubBlocks:
    """Hub members, hash-partitioned into blocks. A tile pairs two blocks of one hub, or a block with itself."""

    def __init__(
        self,
        members: DataFrame,
        texts: DataFrame,
        shingler: _Shingler,
        threshold: JaccardThreshold,
        block_shingles: int,
    ):
        self.texts = texts
        self.block_shingles = block_shingles
        self.join_tiles = partial(_join_tiles, shingler, threshold)
        self.partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = when(count("*") > 1, self._blocks_for(count("*"), F.sum("size")))
        self.members = members.join(
            broadcast_if_small(
                members.groupBy("hub").agg(num_blocks.alias("blocks")).dropna()
            ),
            "hub",
        )

    def all_links(self) -> DataFrame:
        """Return the spanning forests of all tiles, counting each link exactly once."""
        return self._forests(
            self.members, self._one_of("blocks"), self._all_of(col("blocks"))
        )

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Return the `root` of each linked `doc_id`, given `known_edges`. Skips links within a hub's largest component."""
        # Block 0 is its own parent, so the tree pass fully resolves single-block hubs.
        parent = f"greatest(block - 1, 0) DIV {_BRANCHING_FACTOR}"
        children = f"sequence(block * {_BRANCHING_FACTOR} + 1, (block + 1) * {_BRANCHING_FACTOR})"
        adjacent_blocks = expr(
            f"filter(array_prepend({children}, {parent}), other -> other < blocks)"
        )
        tree_edges = self._forests(
            self.members, self._one_of("blocks"), adjacent_blocks
        )
        roots = _find_component_roots(
            tree_edges.select("doc_id", "root").union(known_edges)
        )

        split_members = self.members.where("blocks > 1").join(roots, "doc_id", "left")
        split_members = split_members.withColumn("root", coalesce("root", "doc_id"))
        unresolved_hubs = broadcast_if_small(self._with_strays(split_members))
        if unresolved_hubs.isEmpty():
            return roots
        in_largest = col("root") == col("bulk_root")
        num_outlier_blocks = col("stray_blocks")
        block = when(
            in_largest, num_outlier_blocks + self._one_of("bulk_blocks")
        ).otherwise(self._one_of("stray_blocks"))
        paired_blocks = self._all_of(
            when(in_largest, num_outlier_blocks).otherwise(
                num_outlier_blocks + col("bulk_blocks")
            )
        )
        outlier_edges = self._forests(
            split_members.join(unresolved_hubs, "hub"), block, paired_blocks
        )
        return (
            roots
            if outlier_edges.isEmpty()
            else _find_component_roots(
                outlier_edges.select("doc_id", "root").union(roots)
            )
        )

    def _with_strays(self, members: DataFrame) -> DataFrame:
        """Return hubs with outliers, with block counts for the largest component (`bulk_blocks`) and the rest."""
        component_sizes = members.groupBy("hub", "root").agg(
            count("*").alias("sets"), F.sum("size").alias("size")
        )
        largest = F.max(struct("sets", "size", "root"))
        hubs = component_sizes.groupBy("hub").agg(
            largest["root"].alias("bulk_root"),
            self._blocks_for(largest["sets"], largest["size"]).alias("bulk_blocks"),
            self._blocks_for(
                F.sum("sets") - largest["sets"], F.sum("size") - largest["size"]
            ).alias("stray_blocks"),
        )
        return hubs.where("stray_blocks > 0")

    def _blocks_for(self, num_sets: Column, num_shingles: Column) -> Column:
        """Return a block count that fits in memory, raised for large hubs up to about one tile per partition."""
        min_blocks = ceil(
            (num_shingles + num_sets * _OVERHEAD_PER_SET) / self.block_shingles
        )
        return greatest(
            min_blocks,
            least(
                ceil(num_sets / _SETS_WORTH_A_BLOCK),
                lit(math.isqrt(2 * self.partitions)),
            ),
        )

    @staticmethod
    def _one_of(num_blocks_col: str) -> Column:
        return pmod(xxhash64("digest"), num_blocks_col)

    @staticmethod
    def _all_of(num_blocks: Column) -> Column:
        return sequence(lit(0), num_blocks - 1)

    def _forests(
        self, members: DataFrame, block: Column, paired_blocks: Column
    ) -> DataFrame:
        """Fetch the members' texts and join each member's `block` against its `paired_blocks`."""
        partition_id = expr(
            f"int(pmod(hash(hub) + high * (high + 1) DIV 2 + low, {self.partitions}))"
        )
        member_texts = self.texts.join(
            broadcast_if_small(members.select(*_TEXT_KEY).distinct()), _TEXT_KEY
        ).dropDuplicates(_TEXT_KEY)
        tiles = (
            members.join(member_texts, _TEXT_KEY)
            .withColumn("block", block)
            .withColumn("facing", explode(paired_blocks))
            .withColumns(
                {"low": least("block", "facing"), "high": greatest("block", "facing")}
            )
            .select(
                *_TILE_KEY,
                "block",
                "doc_id",
                "digest",
                "size",
                "copies",
                "owned",
                "text",
            )
            .repartitionById(self.partitions, partition_id)
            .sortWithinPartitions(*_TILE_KEY, "size")
        )
        return store(
            tiles.mapInArrow(
                self.join_tiles, "digest binary, doc_id long, root long, links long"
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    block_shingles: int = 500_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    A document's set is its distinct `width`-word shingles. A shorter text forms a single shingle. Words are split on
    ASCII whitespace, and ASCII letters are lowercased. Two documents are linked if the Jaccard similarity of their
    sets is at least `similarity`. `component_id` is the smallest id in the connected component, and `n_links` is the
    number of other rows directly linked to the document.

    Null texts and texts without words have no shingles or links. Rows with a null id have no links and a null
    component. Duplicate rows are treated like any other duplicates, and different texts with the same id share a
    component. Other columns are ignored, regardless of name.

    Args:
        block_shingles: Approximate maximum number of shingles per block of a large hub. Does not affect the result.
        count_links: If false, omit `n_links`. The components are unchanged, and the cost of a large near-duplicate
            cluster is linear rather than quadratic in its size.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    texts = select_clean_texts(docs).withColumn("text_hash", xxhash64("text"))
    threshold = JaccardThreshold(similarity)
    shingler = _Shingler(_find_frequent_keys(select_clean_texts(docs), width), width)
    signatures = store(
        texts.mapInArrow(
            partial(_compute_signatures, shingler, threshold), _SIGNATURE_SCHEMA
        )
    )

    is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
    digest_groups = signatures.where(is_linkable).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    rows = signatures.join(
        broadcast_if_small(digest_groups.where("copies > 1")), "digest", "left"
    )
    singletons = rows.where(is_linkable & isnull("copies")).fillna(1, "copies")
    representatives = singletons.union(
        rows.where("doc_id = first").dropDuplicates(["digest"])
    )

    hubs = _HubBlocks(
        store(_assign_hub_members(representatives, threshold)),
        texts,
        shingler,
        threshold,
        block_shingles,
    )
    duplicate_edges = rows.where("doc_id > first").select("doc_id", "first")
    output_columns = (
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )
    if not count_links:
        return rows.join(hubs.components(duplicate_edges), "doc_id", "left").select(
            *output_columns
        )

    forests = hubs.all_links()
    link_counts = broadcast_if_small(
        forests.groupBy("digest").agg(F.sum("links").alias("links"))
    )
    roots = _find_component_roots(
        forests.select("doc_id", "root").union(duplicate_edges)
    )
    n_links = when(
        is_linkable, zeroifnull("links") + zeroifnull(col("copies") - 1)
    ).otherwise(0)
    return (
        rows.join(link_counts, "digest", "left")
        .join(roots, "doc_id", "left")
        .select(*output_columns, n_links.alias("n_links"))
    )
