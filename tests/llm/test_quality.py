import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from loadloom.llm.logistic import fit_logistic
from loadloom.llm.quality import classify_quality, extract_text_features
from loadloom.llm.queries import score_document_quality, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def junk_text(seed):
    # Synthetic low-quality text: prose with symbols between the words.
    return "$$$ ".join(random_text(seed).split())


def test_held_out_accuracy(spark, corpus):
    labels_df = read_table(spark, corpus, "labels")
    scores_df = score_document_quality(
        read_table(spark, corpus, "documents"), labels_df.where("doc_id % 3 > 0")
    )
    held_out_df = scores_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_large_site_shifts_scores_more_than_sparse_site(spark):
    # All texts are identical, so scores differ only by site. The first document of each path is unlabelled.
    labels_by_path = {
        (0, 0): [0] * 40,
        (0, 1): [0] * 40,
        (0, 2): [],
        (1, 0): [0],
        (2, 0): [],
    }
    labels_by_path |= {(3, 0): [1] * 40, (3, 1): [0] * 40}
    labels_by_path |= {(host, 0): [1] * 36 + [0] * 4 for host in range(4, 12)}
    rows = [
        (host * 1000 + path * 100 + i, label)
        for (host, path), labels in labels_by_path.items()
        for i, label in enumerate([None, *labels])
    ]
    docs_df = make_documents_df(spark, [(doc_id, random_text(0)) for doc_id, _ in rows])
    scored = collect_by_id(
        classify_quality(
            docs_df,
            make_labels_df(spark, rows),
            expr("doc_id DIV 1000"),
            expr("doc_id DIV 100"),
        )
    )
    bad_path, new_path_of_bad_host, sparse_host, new_host = (
        scored[doc_id].score for doc_id in (0, 200, 1000, 2000)
    )
    assert bad_path < new_path_of_bad_host < sparse_host < new_host
    labels = [label for _, label in rows if label is not None]
    assert new_host == pytest.approx(sum(labels) / len(labels), abs=0.01)
    assert scored[3000].keep and not scored[3100].keep


def estimate_prior_strength(groups):
    """Estimate beta-binomial prior strength by the method of moments, given `good` of `n` documents and a `prior` mean."""
    variance = groups.prior * (1 - groups.prior)
    excess_variance = (
        (groups.good - groups.n * groups.prior) ** 2 / groups.n - variance
    ).sum()
    return (variance * (groups.n - 1)).sum() / excess_variance - 1


def test_evidence_priors_and_scores_match_pandas_reference_on_heterogeneous_sites(
    spark,
):
    rng = np.random.default_rng(0)
    docs = pd.DataFrame(index=range(400))
    docs["host"], docs["path"] = docs.index % 7, docs.index % 3
    is_good = rng.random(400) < 0.2 + 0.08 * docs.host + 0.15 * docs.path
    docs["text"] = [
        random_text(n) if good != (n % 11 == 0) else junk_text(n)
        for n, good in enumerate(is_good)
    ]
    labels = is_good[:300]
    features = (
        extract_text_features(pa.array(docs.text))[1].astype(np.float32).astype(float)
    )
    features = (features - features[:300].mean(axis=0)) / (
        features[:300].std(axis=0) + 1e-3
    )
    weights = fit_logistic(features[:300], labels.to_numpy(), np.ones(300), 1.0)
    logits = weights[0] + features @ weights[1:]
    evidence = logits - np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    docs["own"] = np.append(labels, 1 / (1 + np.exp(-logits[300:])))

    global_prior = (docs.own.sum() + 1) / 402
    aggregations = {"good": ("own", "sum"), "n": ("own", "size")}
    hosts = docs.groupby("host").agg(**aggregations)
    paths = docs.groupby(["host", "path"]).agg(**aggregations)
    host_strength = estimate_prior_strength(hosts.assign(prior=global_prior))
    sibling_paths = hosts - paths
    paths["prior"] = (sibling_paths.good + host_strength * global_prior) / (
        sibling_paths.n + host_strength
    )
    path_strength = estimate_prior_strength(paths)
    docs = docs.join(paths, ["host", "path"])
    prior = (docs.good - docs.own + path_strength * docs.prior) / (
        docs.n - 1 + path_strength
    )
    odds = np.exp(evidence) * prior / (1 - prior)
    assert 1 < host_strength < 100 and 1 < path_strength < 100

    input_dfs = make_documents_df(spark, docs.text), make_labels_df(
        spark, list(enumerate(map(int, labels)))
    )
    actual = (
        classify_quality(*input_dfs, expr("doc_id % 7"), expr("doc_id % 3"))
        .orderBy("doc_id")
        .collect()
    )
    expected = np.column_stack([evidence, docs.prior, prior, odds / (1 + odds)])
    np.testing.assert_allclose([row[1:5] for row in actual], expected, atol=1e-6)


def test_edge_case_rows_and_labels_with_capped_training_sample(spark):
    rows = [
        (doc_id, random_text(doc_id) if doc_id % 4 else junk_text(doc_id))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (5000, 0),
    ]
    docs_df = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    site_columns = col("source"), col("lang")
    scored = classify_quality(
        docs_df, make_labels_df(spark, labels), *site_columns, max_training_rows=60
    ).collect()
    kept_ids = [row.doc_id for row in scored if row.keep]
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {doc_id for doc_id in kept_ids if doc_id in range(200)} == {
        doc_id for doc_id in range(200) if doc_id % 4
    }
    assert [row.score for row in scored if row.doc_id in (1000, 1001, 1002)] == [
        0,
        0,
        0,
    ]
    assert kept_ids.count(1006) == 2 and None in kept_ids


def test_empty_tables_and_single_class_labels(spark):
    assert (
        score_document_quality(
            make_documents_df(spark, []), make_labels_df(spark, [(0, 1)])
        ).collect()
        == []
    )
    for labels in ([], [(0, 1)]):
        scores_df = score_document_quality(
            make_documents_df(spark, [random_text(0), junk_text(1), None]),
            make_labels_df(spark, labels),
        )
        assert [row.keep for row in scores_df.orderBy("doc_id").collect()] == [
            True,
            True,
            False,
        ]
