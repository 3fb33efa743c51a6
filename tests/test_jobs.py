"""Tests for batch job side outputs, idempotency and crash recovery."""

import csv

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from loadloom.plans.current import LOAD_KEY
from loadloom.plans.features.build import build_regional_features
from loadloom.plans.forecast.end_to_end import forecast_end_to_end
from loadloom.plans.ingest.load_files import (
    ingest_wide_load_files,
    merge_load_files,
    initialize_load_table,
    upsert_load_corrections,
)
from loadloom.plans.ingest.readings import (
    ingest_weather_readings,
    quarantine_impossible_readings,
)
from loadloom.settings import Settings
from loadloom.sources.inputs import Inputs
from loadloom.sources.table import Table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    utc_time,
    collect_sorted_rows,
    run_statement_pandas,
    stopping_before_commit,
)
from tests.world import NORTH_REGION, SOUTH_REGION


def test_ingested_and_discarded_reports_sum_to_input_count(spark, awkward, tmp_path):
    for _ in range(2):
        readings_df = ingest_weather_readings(spark, awkward, tmp_path)
    discarded_count = (
        Table(spark, tmp_path / "set_aside_reports")
        .read()
        .agg(F.sum("n_rows"))
        .first()[0]
    )
    assert (
        readings_df.count() + discarded_count
        == Inputs(spark, awkward)["weather_obs"].count()
    )
    partition_dirs = list(tmp_path.glob("readings/run=1/batch=0/nom_reg_folder=*"))
    assert len(partition_dirs) == readings_df.select("nom_reg").distinct().count()


def test_only_quarantined_values_are_nulled(spark, awkward, tmp_path):
    expected = (
        run_statement_pandas("current_readings", awkward)
        .set_index("obs_id")
        .sort_index()[list(Settings().measures)]
    )
    for obs_id, measure in collect_sorted_rows(
        quarantine_impossible_readings(spark, awkward, tmp_path), "obs_id", "measure"
    ):
        expected.loc[obs_id, measure] = np.nan
    stored = (
        Table(spark, tmp_path / "plausible_readings")
        .read()
        .toArrow()
        .to_pandas()
        .set_index("obs_id")
        .sort_index()
    )
    assert stored[expected.columns].equals(expected)


def test_rejected_lines_and_cells_are_quarantined_with_a_reason(
    spark, awkward, tmp_path
):
    ingest_wide_load_files(spark, awkward, tmp_path)
    quarantine_df = Table(spark, tmp_path / "quarantine").read().where("file_id != 3")
    assert collect_sorted_rows(
        quarantine_df.groupBy("file_id", "reason").agg(
            sort_array(collect_list("line_no"))
        )
    ) == [
        (5, "wrong_width", [1]),
        (7, "bad_cell", [3, 3, 3, 3, 4, 4, 4, 4]),
        (7, "bad_date", [8, 9, 10]),
        (7, "blank", [6, 7]),
        (7, "wrong_width", [11, 12]),
    ]


def test_correction_upserts_are_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    inputs = Inputs(spark, awkward)
    table = Table(spark, tmp_path / "loads", key=LOAD_KEY)
    expected_df = upsert_load_corrections(spark, awkward)
    initialize_load_table(table, inputs)
    for file_id in (9, 3, 7, 3):
        lines_df = inputs["load_files"].where(col("file_id") == file_id)
        merge_load_files(
            table,
            Table(spark, tmp_path / "quarantine", key=["file_id"], grouped=True),
            lines_df,
        )
    assert_same_rows(
        table.read().select(*expected_df.columns[:-1]), expected_df.drop("outcome")
    )
    assert_same_rows(upsert_load_corrections(spark, awkward, tmp_path), expected_df)


def test_regional_features_are_partitioned_by_series_with_manifest(
    spark, awkward, tmp_path
):
    build_regional_features(spark, awkward, tmp_path)
    measures = dict(
        collect_sorted_rows(
            Table(spark, tmp_path / "regions/feature_manifest").read(),
            "series",
            "measures",
        )
    )
    assert (
        measures[NORTH_REGION] == list(Settings().measures)
        and "cloud_pct" not in measures[SOUTH_REGION]
    )
    assert (
        len(list(tmp_path.glob("regions/features/run=0/batch=0/series_folder=*")))
        == len(measures)
        == 3
    )
    assert collect_sorted_rows(
        Table(spark, tmp_path / "regions/set_aside_loads")
        .read()
        .select("reason")
        .distinct()
    ) == [
        ("repeated",),
        ("superseded",),
    ]


@pytest.fixture(scope="module")
def unbroken_run(spark, sample):
    return forecast_end_to_end(spark, sample).toArrow()


def test_interrupted_run_resumes_without_recomputing_completed_stages(
    spark, sample, tmp_path, unbroken_run
):
    for stage in ("feature_manifest", "models", "forecast"):
        with stopping_before_commit(stage), pytest.raises(SimulatedCrash):
            forecast_end_to_end(spark, sample, tmp_path)
    assert_same_rows(forecast_end_to_end(spark, sample, tmp_path), unbroken_run)
    # Only the features are committed twice: the first crash falls between the feature and manifest commits.
    tables = ("features", "feature_manifest", "models", "forecast")
    assert [len(Table(spark, tmp_path / name).runs()) for name in tables] == [
        2,
        1,
        1,
        1,
    ]
    with open(tmp_path / "forecast.csv", newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file)
    assert (
        "pred_France" in header
        and len(lines) == Inputs(spark, sample)["forecast_template"].count()
    )
