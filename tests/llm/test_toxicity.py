import math
import random
import re
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadloom.llm import toxicity
from loadloom.llm.logistic import fit_logistic, log_loss
from loadloom.llm.queries import read_table, toxicity_scores
from loadloom.llm.toxicity import (
    build_dictionary_pair,
    score_toxicity,
    train_dictionaries,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_folder

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnak", "flumph", "dreggle"]


def toxic_text(seed):
    rng = random.Random(seed)
    words = random_text(seed).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


ROWS = [
    (doc_id, random_text(doc_id) if doc_id % 5 else toxic_text(doc_id))
    for doc_id in range(400)
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def test_held_out_precision_and_recall(spark):
    folder = data_folder("sf0.1")
    held_out_df = (
        toxicity_scores(spark, folder)
        .where("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    true_positives, n_predicted, n_toxic = held_out_df.agg(
        *map(F.sum, (expr("toxic * predicted"), "predicted", "toxic"))
    ).first()
    assert true_positives / n_predicted > 0.9 and true_positives / n_toxic > 0.75


def test_detects_insults_at_text_boundaries_and_scores_edge_case_rows(spark):
    boundary_rows = [
        (2000, f"GROBNAK! {random_text(2000)} Flumph"),
        (2001, f"{EDGE_CASE_ROWS[4][1]} {' '.join(INSULTS * 20)}"),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
    ]
    scores = score_toxicity(
        make_documents_df(spark, [*ROWS, *EDGE_CASE_ROWS, *boundary_rows]),
        make_labels_df(spark, labels),
        16_000,
        64_000,
    )
    scores = scores.collect()
    assert len(scores) == len(ROWS) + len(EDGE_CASE_ROWS) + len(boundary_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.7} == {
        *range(0, 400, 5),
        2000,
        2001,
    }


def test_score_is_independent_of_doc_id_and_partitioning(spark):
    docs_df = make_documents_df(spark, [*ROWS, (-1, ROWS[5][1])])
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    scores = collect_by_id(score_toxicity(docs_df, labels_df))
    assert scores[-1].score == scores[5].score
    assert sort_rows(
        score_toxicity(docs_df.repartition(5), labels_df).collect()
    ) == sort_rows(scores.values())


def test_scores_match_python_reference_that_compresses_every_window(spark):
    docs_df = make_documents_df(spark, ROWS)
    labels = [int(doc_id % 5 == 0 or doc_id % 97 == 1) for doc_id in range(300)]
    folds = dict(docs_df.select("doc_id", expr("pmod(xxhash64(text), 8)")).collect())
    dictionaries = train_dictionaries(
        [(ROWS[n][1], bool(label), folds[n]) for n, label in enumerate(labels)]
    )
    get_compressor = cache(toxicity._build_compressor)
    savings = []
    fits = []
    for doc_id, text in ROWS:
        data, (non_toxic_dict, toxic_dict) = (
            re.sub(r"\W", " ", f" {text.lower()} ").encode(),
            dictionaries[folds[doc_id]],
        )
        windows = [
            b"\1" * 32 + data[start : start + 60] + b"\1" * 32
            for start in range(0, len(data) - 7, 53)
        ]
        savings.append(
            [
                len(get_compressor(non_toxic_dict).compress(w))
                - len(get_compressor(toxic_dict).compress(w))
                for w in windows
            ]
        )
    for threshold in range(1, 6):
        counts = [
            (
                len(doc_savings),
                sum(bytes_saved >= threshold for bytes_saved in doc_savings),
            )
            for doc_savings in savings
        ]
        log_counts = [
            [round(4 * math.log(count + 1)) / 4 for count in pair] for pair in counts
        ]
        features = np.array(
            [(size, hits, hits > 0, size * (hits > 0)) for size, hits in log_counts]
        )
        training_data = features[:300], np.array(labels), np.ones(300)
        weights = fit_logistic(*training_data, penalty=0.1)
        scores = 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))
        fits.append(
            (
                log_loss(weights, *training_data),
                threshold,
                [(score, *pair) for score, pair in zip(scores, counts)],
            )
        )
    actual = collect_by_id(
        score_toxicity(docs_df, make_labels_df(spark, list(enumerate(labels))))
    )
    assert [actual[doc_id][1:] for doc_id, _ in ROWS] == [
        pytest.approx(row, abs=1e-6) for row in min(fits)[2]
    ]


def test_dictionary_grows_to_fit_all_fragments():
    fragments = np.frombuffer(b"".join(b"%08d" % i for i in range(9000)), np.uint64)
    non_toxic_dict, toxic_dict = build_dictionary_pair(fragments[:3], fragments)
    assert (
        len(non_toxic_dict) == len(toxic_dict)
        and len(set(toxic_dict.split(b"\0")) - {b""}) == 9000
    )


def test_empty_tables(spark):
    assert (
        score_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, [(0, 1)])
        ).collect()
        == []
    )
    assert (
        score_toxicity(
            make_documents_df(spark, [toxic_text(0)]), make_labels_df(spark, [])
        )
        .first()
        .score
        == 0.5
    )
