import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import jaccard
from loadloom.llm.components import connected_components
from loadloom.llm.jaccard import cluster_near_duplicates
from loadloom.llm.ragged import Ragged
from loadloom.llm.set_join import SetSimilarityJoin, JaccardThreshold
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    words_of,
)
from tests.support import capture_spark_events


def is_similar(left, right, threshold):
    return bool(left and right) and Fraction(
        len(left & right), len(left | right)
    ) >= Fraction(str(threshold))


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def brute_force_similarity_join(rows, width, threshold):
    ids = [doc_id for doc_id, _ in rows]
    tokenized = [words_of(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    non_null_indices = [i for i, doc_id in enumerate(ids) if doc_id is not None]
    pairs = [
        (left, right)
        for left, right in combinations(non_null_indices, 2)
        if is_similar(shingle_sets[left], shingle_sets[right], threshold)
    ]
    roots = find_component_roots([(ids[left], ids[right]) for left, right in pairs])
    link_counts = np.bincount(
        np.array(pairs, int).ravel(), minlength=len(rows)
    ).tolist()
    return sort_rows(
        (doc_id, len(shingle_sets[i]), roots.get(doc_id, doc_id), link_counts[i])
        for i, doc_id in enumerate(ids)
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_text(
            rng.random(), rng.randrange(2)
        ).split()
    return " ".join(words)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([0.3, 0.6, 0.8, 1]),
)
def test_two_token_partitions_find_each_pair_exactly_once(sets, threshold):
    sets, actual = sorted(sets, key=len), []
    for partition_tokens in (np.arange(0, 12, 2), np.arange(1, 12, 2)):
        join = SetSimilarityJoin(
            Ragged.of_lists(list(map(sorted, sets))),
            partition_tokens,
            JaccardThreshold(threshold),
        )
        actual += [(match, row) for row, matches in join.answers() for match in matches]
    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (left, right)
        for left, right in pairs
        if is_similar(sets[left], sets[right], threshold)
    ]


@pytest.mark.parametrize(
    "width, similarity, block_shingles",
    [(5, 0.8, 500_000), (4, 0.85, 1200), (1, 0.7, 5000)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, similarity, block_shingles
):
    rng = random.Random(width)
    chain_words = random_text("chain", 300).split()
    boilerplate = random_text("boilerplate", 50)
    texts = [
        *(
            apply_random_edits(random_text("large group", 120), i % 6, rng)
            for i in range(120)
        ),
        *(apply_random_edits(random_text(i // 3, 80), i % 3, rng) for i in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)),
        *(f"{boilerplate} {random_text(-i, i)}" for i in range(30)),
        *(
            "a b",
            "A\tB\n",
            "b a",
            "a b c",
            "é",
            "a " * 9,
            "a " * 30,
            apply_random_edits(EDGE_CASE_ROWS[4][1], 100, rng),
        ),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "a b"),
        (-5, "b a"),
        (-5, "a b c"),
        (7, random_text("large group", 121)),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width, similarity, block_shingles
    )
    expected = brute_force_similarity_join(rows, width, similarity)
    assert sort_rows(clusters_df.collect()) == expected
    components_df = cluster_near_duplicates(
        make_documents_df(spark, rows),
        width,
        similarity,
        block_shingles,
        count_links=False,
    )
    assert sort_rows(components_df.collect()) == sort_rows(row[:3] for row in expected)


def test_work_scales_linearly_with_cluster_size_without_link_counts(spark, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_join_tiles = jaccard._join_tiles

    def record_batch_size(batch):
        row_counter.add(len(batch))
        return batch

    def count_tile_rows(cluster_size):
        row_counter.value = 0
        docs_df = make_documents_df(
            spark, [f"{random_text('notice', 100)} {i}" for i in range(cluster_size)]
        )
        components_df = cluster_near_duplicates(
            docs_df, block_shingles=5000, count_links=False
        )
        assert components_df.groupBy("component_id").count().collect() == [
            (0, cluster_size)
        ]
        return row_counter.value

    monkeypatch.setattr(
        jaccard,
        "_join_tiles",
        lambda *args: original_join_tiles(*args[:-1], map(record_batch_size, args[-1])),
    )
    assert 0 < count_tile_rows(3000) < 15 * count_tile_rows(300)


def test_shingle_occurring_once_per_batch_is_counted_without_window_function(
    spark, setting, tmp_path
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = [
        (doc_id, f"{random_text('notice', 40)} {random_text(doc_id, doc_id // 4)}")
        for doc_id in range(60)
    ]
    actual = []
    docs_df = make_documents_df(spark, rows)
    events = capture_spark_events(
        spark,
        tmp_path / "events",
        lambda: actual.extend(cluster_near_duplicates(docs_df).collect()),
    )
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert sort_rows(actual) == brute_force_similarity_join(rows, 5, 0.8) and any(
        row.n_links for row in actual
    )
    assert "windowspecdefinition(token" not in plans and re.search(
        r"Keys \[1]: \[token#.*\n.*partial_count", plans
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("a", 23), ("a", 20), ("b", 23), ("b", 19)]
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), width=4, similarity=0.85
    )
    assert sort_rows(clusters_df.collect()) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None), (1, "")]])
def test_handles_empty_tables_and_empty_documents(spark, rows):
    assert sort_rows(
        cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == [(doc_id, 0, doc_id, 0) for doc_id, _ in rows]
    components_df = cluster_near_duplicates(
        make_documents_df(spark, rows), count_links=False
    )
    assert sort_rows(components_df.collect()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 7),
        (900, 900),
        (200, 500),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 901)], "a long, b long")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in find_component_roots(edges).items() if node != root
    }
