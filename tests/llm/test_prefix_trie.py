"""Test the prefix trie against a brute-force reference that enumerates every prefix. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from loadloom.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm.corpus import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    make_conversations_df,
    sort_rows,
)


def expected_prefixes(paths):
    """Yield the expected `with_end_digests` rows, without `chars`, from each conversation's (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(not child_counts[node] for node in subtree)
        saved_chars = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == prefix
        )
        stats = (
            len(ids),
            child_counts[prefix],
            n_leaves,
            saved_chars,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        yield ids[0], len(prefix), (
            ids_by_prefix[prefix[:-1]][0] if prefix else None
        ), *stats


def get_conversation_paths(rows):
    return {
        conv_id: tuple(row[1:] for row in turns)
        for conv_id, turns in group_by_conversation(rows).items()
        if conv_id is not None
    }


def collect_trie_nodes(turns_df, **options):
    return sort_rows(
        with_end_digests(build_prefix_trie(turns_df, **options)).drop("chars").collect()
    )


def test_small_trie_matches_hand_computed_result(spark):
    conversations = {
        4: ["Hi", "Hello"],
        2: ["Hi", "Hello"],
        9: ["Hi"],
        7: ["Hi", "Bye"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        make_conversations_df(spark, rows),
        spark.createDataFrame([(1,), (2,)], "conv_id int"),
    )
    assert sort_rows(trie.nodes.collect()) == [
        (1, 0, None, 0, 5, 1, 2, 11),
        (2, 1, 1, 2, 4, 2, 2, 11),
        (2, 2, 2, 5, 2, 0, 1, 5),
        (7, 2, 2, 3, 1, 0, 1, 0),
    ]
    assert sort_rows(trie.ends.collect()) == [
        (1, 0, [1]),
        (2, 1, [9]),
        (2, 2, [2, 4]),
        (7, 2, [7]),
    ]


@pytest.mark.parametrize("shard_size", [2048, 7, 1])
def test_trie_is_independent_of_shard_size(spark, shard_size):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user"] * 9 + ["tool"]),
            rng.choice(["yes"] * 5 + ["no, é"]),
        )
        for conv_id in rng.sample(range(-200, 2000), 300)
        for turn in range(rng.randint(1, 8))
    ]
    assert collect_trie_nodes(
        make_conversations_df(spark, rows), shard_size=shard_size
    ) == sort_rows(expected_prefixes(get_conversation_paths(rows)))


def test_member_lists_of_duplicate_conversations_are_capped_at_shard_size(spark):
    turns_df = spark.range(9000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "string(id % 3 = 0) AS text"
    )
    trie = build_prefix_trie(turns_df, shard_size=500)
    assert trie.ends.agg(F.max(size("members"))).first()[0] == 500
    actual = sort_rows(with_end_digests(trie).drop("chars").collect())
    assert actual == sort_rows(
        expected_prefixes(get_conversation_paths(turns_df.collect()))
    )


def test_handles_conversations_with_thousands_of_turns(spark):
    turns_df = spark.range(9999).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text"
    )
    nodes_df = build_prefix_trie(turns_df, shard_size=1).nodes
    assert nodes_df.count() == 5001 and nodes_df.where("depth = 0").first()[-4:] == (
        2,
        1,
        1,
        2 * 4999,
    )


def test_handles_edge_case_rows(spark):
    assert collect_trie_nodes(
        make_conversations_df(spark, EDGE_CASE_TURNS)
    ) == sort_rows(expected_prefixes(get_conversation_paths(EDGE_CASE_TURNS)))


def test_empty_table(spark):
    assert collect_trie_nodes(make_conversations_df(spark, [])) == []
