"""Build a prefix trie of conversation turns using vertical bitmaps.

Conversations are sorted to colocate shared prefixes, then split into shards of bounded size. Each shard builds an
inverted index from (position, turn) to a bitset of conversations. A depth-first traversal intersects each node's bitset
with these postings: a non-empty intersection is a child, its population count is the child's size, and the bits not
assigned to any child are the conversations that end at the node. See Ayres et al., "Sequential pattern mining using a
bitmap representation" (2002).

A prefix shared by many conversations simply spans several shards. Only these split nodes are merged afterwards.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    isnotnull,
    length,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.conversations import normalize_turns
from loadloom.llm.tables import broadcast_if_small, store

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NODE_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "parent": pa.binary(),
        **dict.fromkeys(
            ("shard", "conv_id", "depth", "parent_conv_id", "chars", *_COUNT_COLUMNS),
            pa.int64(),
        ),
        "members": pa.list_(pa.int64()),
    }
)
_ROOT_DIGEST = bytes(16)
# Number of leading turns in the sort key. Deeper nodes are still correct but need merging more often.
_SORTED_TURNS = 4
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie whose nodes are prefixes of `depth` turns, keyed by `depth` and the smallest `conv_id` with that prefix.

    Attributes:
        nodes: One row per node, with `parent_conv_id`, `chars` (length of the last turn's text), `n_convs` and
            `n_children`. `n_leaves` and `saved_chars` (characters saved by prefix sharing) are subtree totals.
        ends: The ids of the conversations that end at each node, as ascending `members` arrays of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame


def _build_digest_paths(turns: DataFrame) -> DataFrame:
    """Return each conversation's ordered turn digests as `path` and its text lengths as `chars`."""
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    digest = unhex(
        sha2(concat_ws(":", octet_length("role"), "role", "text"), 256)
    ).alias("digest")
    turn_struct = when(
        isnotnull("text"), struct("position", digest, length("text").alias("chars"))
    )
    sorted_turns = sort_array(collect_list(turn_struct))
    numbered_turns = turns.withColumn("position", position)
    return numbered_turns.groupBy("conv_id").agg(
        sorted_turns["digest"].alias("path"), sorted_turns["chars"].alias("chars")
    )


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def build_shard_nodes(conversations: Sequence[dict]) -> list[dict]:
    """Return one shard's trie nodes, parents before children. `conversations` must be sorted by id."""
    postings = defaultdict(int)
    for bit, conversation in enumerate(conversations):
        for position_and_turn in enumerate(conversation["path"]):
            postings[position_and_turn] |= 1 << bit

    nodes = {}
    stack = [
        ((1 << len(conversations)) - 1, {"node": _ROOT_DIGEST, "depth": 0, "chars": 0})
    ]
    while stack:
        bitset, node = stack.pop()
        min_conv_id = conversations[_lowest_set_bit(bitset)]["conv_id"]
        depth = node["depth"]
        ended_ids = []
        children = []
        node |= {
            "shard": conversations[0]["conv_id"],
            "conv_id": min_conv_id,
            "n_convs": bitset.bit_count(),
        }
        child_fields = {
            "parent": node["node"],
            "parent_conv_id": min_conv_id,
            "depth": depth + 1,
        }
        while bitset:
            member = conversations[_lowest_set_bit(bitset)]
            if len(member["path"]) == depth:
                ended_ids.append(member["conv_id"])
                bitset &= bitset - 1
                continue
            turn = member["path"][depth]
            child_bitset = bitset & postings[depth, turn]
            child_digest = hashlib.sha256(node["node"] + turn).digest()[
                : len(_ROOT_DIGEST)
            ]
            children.append(
                (
                    child_bitset,
                    {
                        "node": child_digest,
                        "chars": member["chars"][depth],
                        **child_fields,
                    },
                )
            )
            bitset ^= child_bitset
        stack += children
        node_counts = {
            "n_leaves": int(not children),
            "saved_chars": (node["n_convs"] - 1) * node["chars"],
        }
        nodes[node["node"]] = (
            node | node_counts | {"n_children": len(children), "members": ended_ids}
        )

    for node in reversed(nodes.values()):
        if node["depth"]:
            for column in ("n_leaves", "saved_chars"):
                nodes[node["parent"]][column] += node[column]
    return list(nodes.values())


def _build_shard_tries(
    shard_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), shard_size):
            shard = batch.slice(start, shard_size).sort_by("conv_id")
            yield pa.RecordBatch.from_pylist(
                build_shard_nodes(shard.to_pylist()), _NODE_SCHEMA
            )


def _adjust_split_node_counts(parts: pa.Table) -> pa.Table:
    """Adjust one shard's partial counts for split nodes so they sum across shards. A split node's parent is also split.

    A node counts as a child or leaf only in the shard with its smallest id. Every other shard adds its `chars` to
    `saved_chars` once more.
    """
    rows = parts.sort_by([("depth", "descending")]).to_pylist()
    excess_children = defaultdict(int)
    excess_leaves = defaultdict(int)
    extra_saved_chars = defaultdict(int)
    for row in rows:
        node = row["node"]
        parent = row["parent"]
        is_duplicate = row["conv_id"] != row["first"]
        excess_leaves[node] += not row["n_children"] and (
            is_duplicate or row["branches"]
        )
        extra_saved_chars[node] += is_duplicate * row["chars"]
        row["n_children"] -= excess_children[node]
        row["n_leaves"] -= excess_leaves[node]
        row["saved_chars"] += extra_saved_chars[node]
        excess_children[parent] += is_duplicate
        excess_leaves[parent] += excess_leaves[node]
        extra_saved_chars[parent] += extra_saved_chars[node]
    return pa.Table.from_pylist(rows, parts.schema)


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, shard_size: int = 2048
) -> PrefixTrie:
    """Build the trie from rows of `conv_id`, `turn`, `role` and `text`. Turns match if both role and text are equal.

    A null role or text is treated as empty. A null `turn` sorts first, and ties are broken by role and text. Duplicate
    rows count as separate turns, and rows with a null id are dropped. Texts of any length are compared by SHA-256
    digest, and only the digests are collected per conversation. Empty input produces no nodes, not even the root. Other
    columns are ignored, regardless of name.

    Args:
        conv_ids: Conversations to include even if they have no turns, in which case they end at the root.
        shard_size: Maximum number of conversations per bitset. Does not affect the result.
    """
    paths = store(
        _build_digest_paths(
            normalize_turns(turns, conv_ids).where("conv_id IS NOT NULL")
        )
    )
    # Identical conversations are contiguous and sorted by id, so their id lists do not interleave across shards.
    sort_keys = F.slice("path", 1, _SORTED_TURNS), xxhash64("path"), "conv_id"
    sorted_paths = paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shard_nodes = store(
        sorted_paths.mapInArrow(
            partial(_build_shard_tries, shard_size), from_arrow_schema(_NODE_SCHEMA)
        )
    )

    aggregates = (
        F.min("conv_id").alias("first"),
        (F.max("n_children") > 0).alias("branches"),
        count("*").alias("parts"),
    )
    split_nodes = broadcast_if_small(
        shard_nodes.groupBy("node").agg(*aggregates).where("parts > 1").drop("parts")
    )
    flagged_nodes = shard_nodes.join(split_nodes, "node", "left")
    partial_nodes = flagged_nodes.where("first IS NOT NULL").drop("members")
    merged_nodes = (
        partial_nodes.groupBy("shard")
        .applyInArrow(_adjust_split_node_counts, partial_nodes.schema)
        .groupBy("parent", col("first").alias("conv_id"), "depth", "chars")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    all_nodes = (
        flagged_nodes.where("first IS NULL")
        .drop("first")
        .unionByName(merged_nodes, allowMissingColumns=True)
    )
    parent_id = coalesce("first", "parent_conv_id").alias("parent_conv_id")
    nodes = all_nodes.join(
        split_nodes.select(col("node").alias("parent"), "first"), "parent", "left"
    )
    ends = flagged_nodes.where(size("members") > 0).withColumn(
        "conv_id", coalesce("first", "conv_id")
    )
    node_key = "conv_id", "depth"
    return PrefixTrie(
        nodes.select(*node_key, parent_id, "chars", *_COUNT_COLUMNS),
        ends.select(*node_key, "members"),
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_ids(node_rows: Iterator[dict]) -> dict:
        first_row = next(node_rows)
        digest = hashlib.sha256(first_row.pop("listed").encode())
        for row in node_rows:
            digest.update(f",{row['listed']}".encode())
        return first_row | {"ends_sha256": digest.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    nodes = (
        hash_node_ids(node_rows)
        for _, node_rows in groupby(rows, itemgetter("conv_id", "depth"))
    )
    while chunk := list(islice(nodes, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the sorted, comma-separated ids that end at each node.

    The ids are hashed incrementally, one `ends` row at a time, so a node can have any number of them.
    """
    node_key = ["conv_id", "depth"]
    id_lists = trie.ends.repartition(*node_key).sortWithinPartitions(
        *node_key, col("members")[0]
    )
    id_lists = id_lists.select(
        *node_key, array_join(col("members").cast("array<string>"), ",").alias("listed")
    )
    digests = id_lists.mapInArrow(
        _hash_id_lists, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
