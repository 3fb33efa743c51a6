"""Tests for listing, restoring and scoring model versions, using linear models with one weight per feature."""

from types import SimpleNamespace

import pytest

from loadloom import cli
from loadloom.models.history import (
    model_history,
    read_model_versions,
    read_models_as_of,
    restore_models,
)
from loadloom.models.store import (
    MODEL_COLUMNS,
    conform_to_model_schema,
    open_model_store,
)
from loadloom.operators.scaling import fit_standard_scalers
from loadloom.plans.training.rollback import (
    choose_versions,
    roll_back_models,
    score_versions,
)
from loadloom.sources.table import Table
from tests.support import (
    SimulatedCrash,
    utc_time,
    collect_sorted_rows,
    stopping_before_commit,
)


def make_linear_model(series, scalers=None, **weights):
    return (
        series,
        list(weights),
        scalers,
        [(list(map(float, weights.values())), [0.0], None, None, None, None)],
    )


def make_models_df(spark, *rows):
    schema = ", ".join(
        f"{name} {MODEL_COLUMNS[name]}"
        for name in ("series", "feature_names", "scalers", "layers")
    )
    return conform_to_model_schema(
        spark.createDataFrame(list(rows), schema).coalesce(1)
    )


def collect_weights(models_df):
    return dict(
        collect_sorted_rows(
            models_df.selectExpr("series", "layers[0].weight[0] AS weight")
        )
    )


def make_dataset(spark, series_names, residuals=(-10.0, 10.0, -10.0, 10.0)):
    """Build a dataset with standardized `x`. The default residuals are 10x, so weight w has RMSE 10 |w - 1| MW."""
    pairs = list(enumerate(zip((-1.0, 1.0, -1.0, 1.0), residuals)))
    rows = [
        (name, utc_time("2021-01-01", step), *pair)
        for name in series_names
        for step, pair in pairs
    ]
    history_df = spark.createDataFrame(
        rows, "series string, date_utc timestamp, x double, residual double"
    ).coalesce(1)
    return SimpleNamespace(
        history=history_df,
        scalers=fit_standard_scalers(history_df, ["series"], ["x", "residual"]),
    )


@pytest.fixture
def store(spark, tmp_path):
    table = open_model_store(spark, tmp_path / "models")
    initial_models = (
        make_linear_model("worse", x=0.75),
        make_linear_model("better", x=0),
        make_linear_model("stale", x=2),
        make_linear_model("gone", x=1),
        make_linear_model("no load", x=1),
    )
    table.overwrite(make_models_df(spark, *initial_models))
    table.overwrite(
        make_models_df(
            spark,
            make_linear_model("worse", x=0.5),
            make_linear_model("better", x=0.5),
            make_linear_model("stale", x=1, y=1),
        )
    )
    table.append(
        make_models_df(
            spark, make_linear_model("worse", x=3), make_linear_model("new", y=1)
        )
    )
    return table


def test_store_can_be_read_as_of_any_batch(store):
    assert collect_weights(read_models_as_of(store, 0, 0)) == {
        "worse": 0.75,
        "better": 0,
        "stale": 2,
        "gone": 1,
        "no load": 1,
    }
    assert collect_weights(read_models_as_of(store, 1, 0)) == {
        "worse": 0.5,
        "better": 0.5,
        "stale": 1,
    }
    assert collect_weights(read_models_as_of(store, 1, 1)) == collect_weights(
        store.read()
    )
    with pytest.raises(FileNotFoundError, match="no batch 1 in run 0"):
        read_models_as_of(store, 0, 1)


def test_restore_is_recorded_in_history_and_reversible(store):
    original_weights = collect_weights(store.read())
    assert collect_weights(restore_models(store, 0, 0, ["stale", "new"])) == {
        "stale": 2
    }
    assert collect_weights(store.read()) == original_weights | {"stale": 2}
    history_df = (
        model_history(store)
        .where("series IN ('stale', 'gone')")
        .drop("saved_at", "holdout_mse")
    )
    assert collect_sorted_rows(history_df) == [
        ("gone", 1, 0, 0, False, 2, None, None, None),
        ("stale", 1, 0, 0, False, 2, None, None, None),
        ("stale", 2, 1, 0, False, 3, ["y"], [], None),
        ("stale", 3, 1, 2, True, 2, [], ["y"], 1),
    ]
    restore_models(store, 1, 0)
    assert "new" not in collect_weights(store.read())
    restore_models(store, 1, 1)
    assert collect_weights(store.read()) == original_weights


def test_rollback_replaces_worse_unusable_and_missing_models_once_after_crash(
    spark, store, tmp_path
):
    dataset = make_dataset(spark, ["worse", "better", "stale", "gone", "new"])
    original_weights = collect_weights(store.read())
    with stopping_before_commit("models"), pytest.raises(SimulatedCrash):
        roll_back_models(dataset, tmp_path)
    assert collect_weights(store.read()) == original_weights
    assert collect_sorted_rows(roll_back_models(dataset, tmp_path)) == [
        pytest.approx(row)
        for row in [
            ("better", 2, "kept", 2, 5, 2, 5),
            ("gone", 1, "replaced_missing", None, None, 1, 0),
            ("new", 1, "unscored", 1, None, 1, None),
            ("no load", 1, "unscored", None, None, None, None),
            ("stale", 2, "replaced_unusable", 2, None, 1, 10),
            ("worse", 3, "replaced_worse", 3, 20, 1, 2.5),
        ]
    ]
    assert collect_weights(store.read()) == {
        "worse": 0.75,
        "better": 0.5,
        "stale": 2,
        "gone": 1,
        "new": 1,
    }
    assert (
        roll_back_models(dataset, tmp_path).where("outcome LIKE 'replaced%'").isEmpty()
    )
    assert store.batches() == [0, 1, 2]


def test_versions_are_scored_in_batches_with_their_own_scalers(spark, tmp_path):
    store = open_model_store(spark, tmp_path / "models")
    dataset = make_dataset(spark, ["Ys"])
    for scalers in (
        None,
        {"x": (0.0, 1.0), "residual": (0.0, 40.0)},
        {"x": (0.0, 2.0), "residual": (0.0, 10.0)},
    ):
        store.append(make_models_df(spark, make_linear_model("Ys", scalers, x=1)))
    scores_df = score_versions(
        read_model_versions(store), dataset.history, dataset.scalers, versions_at_once=2
    )
    assert [
        rmse for _, rmse in collect_sorted_rows(scores_df, "version", "rmse_mw")
    ] == pytest.approx([0, 30, 5])


def test_rollback_scores_only_loads_since_cutoff(spark, tmp_path):
    store = open_model_store(spark, tmp_path / "models")
    dataset = make_dataset(spark, ["Ys"], (-10.0, 10.0, 10.0, -10.0))
    for weight in (-1, 1):
        store.append(make_models_df(spark, make_linear_model("Ys", x=weight)))
    assert collect_sorted_rows(
        roll_back_models(dataset, tmp_path, since=utc_time("2021-01-01", 2)), "outcome"
    ) == [("replaced_worse",)]
    assert collect_weights(store.read()) == {"Ys": -1}


def test_choose_versions_ignores_small_gains_prefers_latest_on_tie_and_rejects_nan(
    spark,
):
    rmse_by_series = {
        "close": [100, 102],
        "tie": [5, 5, 9],
        "diverged": [7, float("nan")],
    }
    rows = [
        (name, n, n == len(scores), float(rmse))
        for name, scores in rmse_by_series.items()
        for n, rmse in enumerate(scores, 1)
    ]
    scores_df = spark.createDataFrame(
        rows, "series string, version int, is_current boolean, rmse_mw double"
    )
    chosen = collect_sorted_rows(
        choose_versions(scores_df), "series", "outcome", "chosen_version"
    )
    assert chosen == [
        ("close", "kept", 2),
        ("diverged", "replaced_unusable", 1),
        ("tie", "replaced_worse", 2),
    ]


def test_missing_store_raises_and_empty_store_rollback_is_noop(spark, tmp_path):
    store = open_model_store(spark, tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        read_model_versions(store)
    store.overwrite(make_models_df(spark))
    assert roll_back_models(make_dataset(spark, ["Ys"]), tmp_path).isEmpty()


def test_cli_restores_and_lists_models(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    cli.main(["restore", "0", "0", f"--output={tmp_path}", "--series", "gone"])
    cli.main(["models", f"--output={tmp_path}"])
    restored_df = (
        Table(spark, tmp_path / "model_history").read().where("same_as IS NOT NULL")
    )
    assert collect_sorted_rows(restored_df, "series", "version", "is_current") == [
        ("gone", 2, True)
    ]
