"""Validate approximation and optimization jobs against brute-force results on the same tables."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from loadloom.functions.calendar import SLOT_COLUMNS
from loadloom.models.clustering import cluster_vectors
from loadloom.models.robust_line import fit_robust_lines
from loadloom.plans.ingest.feeds import approx_arrival_delays, approx_reporting_stations
from loadloom.plans.load.baselines import additive_seasonal_effects
from loadloom.plans.load.shapes import approx_load_duration_curve, cluster_load_shapes
from loadloom.plans.load.temperature import robust_temperature_slope
from loadloom.sources.table import Table
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_sorted_rows,
    run_statement_pandas,
)


@pytest.fixture(params=["supplied", "awkward"])
def tables(request, awkward):
    return awkward if request.param == "awkward" else data_folder("sf0.01")


def assert_near_quantile(estimate, values, quantile, max_rank_error):
    values, epsilon = np.asarray(values), 1e-6
    assert values.min() - epsilon <= estimate <= values.max() + epsilon
    assert (values < estimate - epsilon).sum() <= (
        quantile + max_rank_error
    ) * values.size + 1
    assert (values <= estimate + epsilon).sum() >= (
        quantile - max_rank_error
    ) * values.size - 1


def test_duration_curves_are_within_rank_error(spark, tables):
    loads = dict(
        list(
            run_statement_pandas("known_loads", tables)
            .groupby(["series", "utc_year"])
            .load_mw
        )
    )
    rows = collect_sorted_rows(approx_load_duration_curve(spark, tables))
    assert len(rows) == 9 * len(loads)
    for series, year, pct, n_loads, estimate in rows:
        assert n_loads == len(loads[series, year])
        assert_near_quantile(estimate, loads[series, year], pct / 100, 0.005)


def test_arrival_delays_are_within_rank_error(spark, tables):
    delays = {}
    for feed, table, id_col in (
        ("weather", "weather_obs", "obs_id"),
        ("load", "load_history", "load_id"),
    ):
        reports = pd.read_parquet(f"{tables}/{table}.parquet").drop_duplicates(id_col)
        minutes = (reports.received_at - reports.date_utc).dt.total_seconds() / 60
        delays |= {
            (feed, month): group
            for month, group in minutes.groupby(
                reports.date_utc.dt.strftime("%Y-%m-01")
            )
        }
    rows = collect_sorted_rows(approx_arrival_delays(spark, tables))
    assert len(rows) == 4 * len(delays)
    for feed, month, permille, n_reports, estimate in rows:
        assert n_reports == len(delays[feed, str(month)])
        assert_near_quantile(
            estimate, delays[feed, str(month)], permille / 1000, 0.0005
        )


def test_approx_station_counts_are_within_tolerance_at_every_grain(spark, tables):
    reports = pd.read_parquet(f"{tables}/weather_obs.parquet").dropna(subset="nom_reg")
    reports = reports.assign(
        month=reports.date_utc.dt.strftime("%Y-%m"), anywhere="ALL", ever="ALL"
    )
    grains = {
        "region_month": ["nom_reg", "month"],
        "region": ["nom_reg", "ever"],
        "month": ["anywhere", "month"],
        "all": ["anywhere", "ever"],
    }
    exact = {
        (grain, *key): group
        for grain, cols in grains.items()
        for key, group in reports.groupby(cols).numer_sta
    }
    rows = collect_sorted_rows(approx_reporting_stations(spark, tables))
    assert [row[:3] for row in rows] == sorted(exact)
    for *key, n_reports, n_stations in rows:
        stations = exact[tuple(key)]
        assert (n_reports, n_stations) == (
            len(stations),
            pytest.approx(stations.nunique(), rel=0.05, abs=2),
        )


def test_additive_effects_match_least_squares_fit(spark, tables):
    loads = run_statement_pandas("known_loads", tables)
    fitted = additive_seasonal_effects(spark, tables).toArrow().to_pandas()
    assert fitted.n_loads.sum() == len(loads)
    for _, group in loads.merge(
        fitted, on=["series", *SLOT_COLUMNS], how="left"
    ).groupby("series"):
        factors = (
            group.iso_week,
            group.iso_weekday,
            group.utc_hour * 60 + group.utc_minute,
        )
        design = np.hstack([pd.get_dummies(factor, dtype=float) for factor in factors])
        np.testing.assert_allclose(
            group.fitted_mw,
            design @ np.linalg.lstsq(design, group.load_mw)[0],
            1e-8,
            1e-8,
        )


def lowest_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum MAE of a linear fit. An optimal line passes through two data points, so check every pair."""
    a, b = np.array(
        [pair for pair in combinations(range(x.size), 2) if x[pair[0]] != x[pair[1]]]
    ).T
    slopes = (y[b] - y[a]) / (x[b] - x[a])
    return (
        np.abs(y - y[a, None] - slopes[:, None] * (x - x[a, None])).mean(axis=1).min()
    )


def test_robust_slopes_minimize_mae(spark, awkward):
    loads = (
        run_statement_pandas("known_loads", awkward)
        .rename(columns={"series": "nom_reg"})
        .query("not 5 <= utc_month <= 10")
    )
    by_region = (
        run_statement_pandas("regional_weather_renormalized", awkward)
        .merge(loads)
        .dropna(subset="temp_c")
        .groupby("nom_reg")
    )
    rows = collect_sorted_rows(robust_temperature_slope(spark, awkward))
    assert {row[0]: row[1] for row in rows} == by_region.size().to_dict()
    for region, _, intercept, slope, mae in rows:
        x, y = by_region.get_group(region)[["temp_c", "load_mw"]].to_numpy().T
        assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), rel=1e-9)
        assert mae == pytest.approx(lowest_absolute_error(x, y), rel=1e-9)


def test_robust_fit_of_oversized_group_matches_single_task_fit(spark):
    rng = np.random.default_rng(0)
    x = np.append(rng.normal(5, 4, 5000).round(1), 999)
    responses = {
        "noisy": (900 - 31 * x + 40 * rng.standard_cauchy(x.size)).round(),
        "exact": 2 + 3 * x,
        "flat": 0 * x,
    }
    df = spark.createDataFrame(
        pd.concat(pd.DataFrame({"k": k, "x": x, "y": y}) for k, y in responses.items())
    )
    direct_mae, refined_mae = (
        dict(
            collect_sorted_rows(
                fit_robust_lines(df, "k", "x", "y", 30, 1.0, points_per_task),
                "k",
                "mae",
            )
        )
        for points_per_task in (10_000, 100)
    )
    assert len(direct_mae) == 3 and refined_mae == pytest.approx(
        direct_mae, rel=1e-8, abs=1e-8
    )


def test_clustering_converges_with_low_inertia_and_is_deterministic(
    spark, tmp_path, setting
):
    tables = data_folder("sf0.01")
    loads = run_statement_pandas("known_loads", tables)
    loads = loads[loads.date_utc == loads.date_utc.dt.floor("30min")]
    curves = loads.pivot_table("load_mw", "series", ["utc_hour", "utc_minute"]).dropna()
    shapes = curves.div(curves.mean(axis=1), axis=0)
    result = cluster_load_shapes(spark, tables, tmp_path).toArrow()
    members = result.to_pandas().set_index("series").loc[shapes.index]
    centers = shapes.groupby(members.cluster_name).mean()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centers.to_numpy(), axis=2)

    assert (
        list(centers.index)
        == [min(group.index) for _, group in members.groupby("cluster_name")]
        and len(centers) == 5
    )
    np.testing.assert_allclose(members.distance, distances.min(axis=1), atol=1e-7)
    assert (members.distance**2).sum() <= 0.35 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    stored_centers = collect_sorted_rows(
        Table(spark, tmp_path / "cluster_centers").read(), "cluster_name", "center"
    )
    np.testing.assert_allclose(
        [center for _, center in stored_centers], centers, atol=1e-7
    )
    setting("spark.sql.shuffle.partitions", "7")
    assert_same_rows(cluster_load_shapes(spark, tables), result)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_cluster_count_is_capped_by_distinct_vectors(spark, distinct):
    rows = [(str(n), [min(n, distinct - 1) ** 4 / 3, 1.0]) for n in range(200)]
    members_df, centers_df = cluster_vectors(
        spark.createDataFrame(rows, "k string, v array<double>"), "k", "v", 5
    )
    assert (
        members_df.select("cluster").distinct().count()
        == centers_df.count()
        == min(distinct, 5)
    )
