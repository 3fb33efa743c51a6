"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from loadloom.operators.ordered import with_nearest_known
from loadloom.operators.scaling import minmax_scale
from loadloom.plans.features.dataset import feature_matrix
from loadloom.plans.weather.panel import Panel
from loadloom.sources.inputs import Inputs
from loadloom.sources.table import Table
from tests.support import assert_same_rows, utc_time


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_output_rows(node) -> int:
    """Return the largest output row count of any node in the plan."""
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_counts = (
        max_output_rows(children.apply(index)) for index in range(children.size())
    )
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


@pytest.fixture
def plans(monkeypatch, setting) -> list[str]:
    """Capture the plan of every Parquet write, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def test_feature_plans_avoid_python_udfs_and_prune_unused_columns(
    spark, awkward, plans
):
    plans.append(get_executed_plan(feature_matrix(spark, awkward)))
    assert not re.search(
        "Python|Arrow|Pandas|temps_present|received_at", "".join(plans)
    )


def test_panel_collects_sizes_on_write_without_count_jobs(spark, awkward, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        "loadloom.plans.weather.panel.task_row_limit",
        lambda _, rows: row_counts.append(rows) or 10_000,
    )
    with monkeypatch.context() as patch:
        for action in ("count", "collect", "isEmpty"):
            patch.setattr(
                type(spark.range(0)),
                action,
                lambda _: pytest.fail("a job only to count"),
            )
        panel = Panel.build(Inputs(spark, awkward), "all")
        panel.station_grid()
    assert (
        row_counts == [panel.readings.count()]
        and panel.longest == panel.tracks.groupBy().max("length").first()[0]
    )


@pytest.mark.parametrize(
    ("column", "condition"), [("series", "series = 'Zone/3'"), ("period", "period = 3")]
)
def test_filter_on_partition_column_prunes_partitions(
    spark, tmp_path, column, condition
):
    df = spark.range(50).selectExpr(
        "id", "concat('Zone/', id % 5) AS series", "id % 5 AS period"
    )
    Table(spark, tmp_path, split_by=column).overwrite(df)
    filtered_df = Table(spark, tmp_path).read().where(condition)
    assert (
        len(filtered_df.collect())
        == max_output_rows(filtered_df._jdf.queryExecution().executedPlan())
        == 10
    )
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{column}\w*#[^\]]* = ",
        get_executed_plan(filtered_df),
    )


def test_result_is_recomputed_after_shuffle_output_loss(spark, awkward):
    features_df = feature_matrix(spark, awkward)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    expected = features_df.toArrow()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(features_df, expected)


def test_minmax_scale_uses_aqe_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "40")
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    scaled_df = minmax_scale(df, ["key"], "id", "scaled")
    assert len(scaled_df.collect()) == 90_000 and "skew=true" in get_executed_plan(
        scaled_df
    )


def test_block_aggregates_reuse_shuffle_exchange(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS key", "nullif(id % 4, 0) AS x")
    neighbours_df = with_nearest_known(
        df, ["key"], "id", (df.id / 10).cast("int"), ["x"]
    )
    assert len(
        neighbours_df.collect()
    ) == 100 and "ReusedExchange" in get_executed_plan(neighbours_df)
