"""Tests for data quality expectations evaluated during writes, and the feature release that depends on them."""

import pytest

from loadloom import cli
from loadloom.sources.gate import Expectation, ExpectationValidator, ExpectationError
from loadloom.sources.table import Table
from tests.support import capture_spark_events, collect_sorted_rows
from tests.world import make_edge_case_tables, write_tables


@pytest.fixture
def loads(spark):
    """Return ten load records, including one null and one negative value."""
    load_expr = "CASE id WHEN 4 THEN NULL WHEN 8 THEN -1 ELSE 5 END AS load"
    return spark.range(10, numPartitions=3).selectExpr(
        "id", "concat('s', id % 3) AS series", load_expr
    )


@pytest.mark.parametrize("layout", [{}, {"split_by": "series", "sort_by": ["id"]}])
def test_overwrite_commits_only_within_failure_threshold(
    spark, loads, tmp_path, layout
):
    table = Table(spark, tmp_path, **layout)
    not_null = Expectation("known", "load IS NOT NULL", among="id > 4")
    validator = ExpectationValidator(
        [Expectation("positive", "load > 0", max_failed_pct=20), not_null], "series"
    )
    table.overwrite(loads, gate=validator)
    assert collect_sorted_rows(validator.report(spark)) == [
        ("known", 5, 0, None, True),
        ("positive", 10, 2, "s1", True),
    ]
    with pytest.raises(ExpectationError, match="^positive: 2 of 9 rows fail$"):
        table.overwrite(
            loads.where("id > 0"),
            gate=ExpectationValidator(validator.expectations, "series"),
        )
    for empty_df in (loads.limit(0), loads.where("hash(id) = 0")):
        with pytest.raises(ExpectationError, match="0 of 0 rows"):
            table.overwrite(empty_df, gate=ExpectationValidator([not_null], "series"))
    assert table.runs() == [0] and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(loads)


def test_validation_triggers_no_extra_spark_job(spark, loads, tmp_path):
    def count_jobs(name, validator):
        table = Table(spark, tmp_path / name)
        events = capture_spark_events(
            spark,
            tmp_path / f"{name}_log",
            lambda: table.overwrite(loads, gate=validator),
        )
        return sum(event["Event"] == "SparkListenerJobStart" for event in events)

    assert (
        count_jobs("checked", ExpectationValidator([Expectation("any")], "series"))
        == count_jobs("plain", None)
        == 1
    )


def test_rejects_duplicate_expectation_names():
    with pytest.raises(ValueError):
        ExpectationValidator([Expectation("same"), Expectation("same")], "series")


def test_truncated_feed_does_not_overwrite_stored_features(
    spark, awkward, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    output_dir = tmp_path_factory.mktemp("released")
    tables = make_edge_case_tables()
    command = [
        "release",
        "--output",
        str(output_dir),
        "--set",
        "max_missing_pct=100",
        "--data",
    ]
    cli.main([*command, str(awkward)])
    truncated_dir = write_tables(
        tmp_path_factory.mktemp("cut_off"),
        tables | {"load_history": tables["load_history"][:20]},
    )
    with pytest.raises(SystemExit, match="not released"):
        cli.main([*command, str(truncated_dir)])
    assert [
        Table(spark, output_dir / name).runs()
        for name in ("features", "feature_manifest")
    ] == [[0], [0]]
    checks_df = Table(spark, output_dir / "feature_checks").read(with_batch=True)
    assert collect_sorted_rows(
        checks_df.where("NOT passed"), "batch", "expectation"
    ) == [(1, "keeps_its_size")]
