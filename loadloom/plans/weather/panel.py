"""Align weather to each series' timeline, using all stations for a region or the assigned station for a metro."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    when,
)

from loadloom.functions.timestamps import utc_date
from loadloom.operators.bloom import BloomFilter
from loadloom.operators.interpolate import align_and_interpolate, interpolate_tracks
from loadloom.operators.quality import (
    count_non_null,
    counts_to_null_profile,
    null_profile,
    prune_sparse_columns,
)
from loadloom.operators.relational import filter_in_list, join_copartitioned
from loadloom.operators.skew import ROWS_PER_TASK, task_row_limit, get_partition_count
from loadloom.operators.timeline import align_observations, join_timeline_columns
from loadloom.operators.weights import weighted_rollup
from loadloom.plans.current import (
    current_readings,
    get_regional_readings,
    store_timelines,
)
from loadloom.plans.weather.population import join_weights, compute_population_weights
from loadloom.session import run_concurrently
from loadloom.settings import METRO_FEATURES, Settings
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import (
    materialize,
    materialize_all,
    materialize_lookup,
    materialize_with_metrics,
)

# Which series to process. With "all", a region name that is mapped to a station is treated as a metro.
Scope = Literal["regions", "metros", "all"]
Step = Callable[[DataFrame], DataFrame]
# A large region's stations are interpolated in hash groups (`bundle`) of about this many readings. This computes most
# of the weighted sum before any shuffle, while still distributing a region with many stations across tasks.
READINGS_PER_BUNDLE = 16_384
# A series is processed in a single task if its readings and station grid rows fit in this many blocks.
WHOLE_BLOCKS = 8
# A station's readings are replicated for a metro only if there are at most this many per timeline position.
COPIES_PER_POSITION = 4
# Timeline buckets are sized for this many rows per load: the load itself, a reading and an interpolated row.
ROWS_PER_LOAD = 3
# A task may process up to this multiple of its usual row count if reading a stored bucket avoids a shuffle.
BUCKET_HEADROOM = 2
# Identifies where a reading was taken. A station's department, and therefore its weight, can change.
SITE_KEY = ["nom_reg", "numer_sta", "code_dep"]
# Identifies a series' weather source: an entire region or, for a mapped series, one assigned station in that region.
SOURCE_KEY = ["nom_reg", "is_mapped", "assigned"]


def get_panel_input_tables(scope: Scope) -> list[str]:
    """Return the names of the input tables required to build a panel."""
    mapping_tables = [] if scope == "regions" else ["metro_stations"]
    return [
        "weather_obs",
        "load_history",
        "forecast_horizon",
        "departments",
        "covered_departments",
        *mapping_tables,
    ]


def get_station_mapped_series(inputs: Inputs) -> DataFrame:
    """Return each `series` that is mapped to a single weather station, with that station and its region."""
    return inputs["metro_stations"].withColumnRenamed("metro", "series")


def get_series_in_scope(inputs: Inputs, scope: Scope) -> DataFrame | None:
    """Return the `series` eligible for weather data in `scope`, or None if all are eligible."""
    if scope == "regions":
        return inputs["weather_obs"].selectExpr("nom_reg AS series").distinct()
    return get_station_mapped_series(inputs) if scope == "metros" else None


def _build_series_manifest(
    inputs: Inputs, scope: Scope, counts_df: DataFrame, timeline_df: DataFrame
) -> DataFrame:
    """Build the manifest, including each series' `SOURCE_KEY` and its region's station group count (`bundles`)."""
    settings = inputs.settings
    year = F.year(utc_date("date_utc"))
    series_df = (
        timeline_df.where("pos IN (1, length)")
        .groupBy("series", "length")
        .agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"))
    )
    if scope == "regions":
        series_sources_df = series_df.selectExpr(
            "*", "series AS nom_reg", "string(NULL) AS numer_sta"
        )
    else:
        mapped_df = series_df.join(get_station_mapped_series(inputs), "series", "left")
        series_sources_df = mapped_df.withColumn(
            "nom_reg", coalesce("nom_reg", "series")
        )
    return (
        series_sources_df.join(
            counts_to_null_profile(counts_df, settings.max_missing_pct),
            "nom_reg",
            "left",
        )
        .where("numer_sta IS NOT NULL OR measures IS NOT NULL")
        .selectExpr(
            "nom_reg",
            *series_df.columns,
            "coalesce(measures, array()) AS measures",
            "numer_sta IS NOT NULL AS is_mapped",
            "coalesce(numer_sta, '') AS assigned",
            f"ceil(profile[0].n_readings / {READINGS_PER_BUNDLE}) AS bundles",
        )
    )


def _with_source_keys(df: DataFrame) -> DataFrame:
    """Emit each station row twice: once with its region's `SOURCE_KEY` and once with that of its assigned metros."""
    return df.selectExpr(
        "*", "stack(2, false, '', true, numer_sta) AS (is_mapped, assigned)"
    )


def _match_sites_to_series(
    manifest_df: DataFrame, sites_df: DataFrame
) -> list[DataFrame]:
    """Match sites to any region or metro series that use them, returning site-source and series-station mappings."""
    site_sources_df = _with_source_keys(sites_df)
    sources_df = manifest_df.groupBy(*SOURCE_KEY, "measures", "bundles").agg(
        F.max("length").alias("length")
    )
    stations_df = site_sources_df.select(*SOURCE_KEY, "numer_sta").distinct()
    return materialize_all(
        site_sources_df.join(sources_df, SOURCE_KEY),
        manifest_df.join(stations_df, SOURCE_KEY, "left"),
    )


def _with_track_keys(df: DataFrame) -> DataFrame:
    """Add the hash keys `bundle` and `track`, which are cheaper to sort by than series and station."""
    return df.selectExpr(
        "*",
        "xxhash64(series, numer_sta) AS track",
        "xxhash64(series, pmod(xxhash64(numer_sta), bundles)) AS bundle",
    )


def _get_readings_in_scope(
    inputs: Inputs, scope: Scope, latest_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the readings in `scope` and, if they are a subset, `count_non_null` over all regional readings."""
    readings_df = latest_df.dropna(subset="nom_reg").drop("obs_id")
    if scope != "metros":
        return readings_df, None
    metro_readings_df = filter_in_list(
        readings_df,
        "numer_sta",
        materialize_lookup(get_station_mapped_series(inputs).select("numer_sta")),
    )
    return metro_readings_df, materialize(
        count_non_null(readings_df, "nom_reg", inputs.settings.measures)
    )


@dataclass(frozen=True)
class Panel:
    """Materialized tables used to compute the weather for each series.

    Attributes:
        readings: The current readings with a non-null region; limited to assigned stations in the "metros" scope.
        timeline: The timestamps of every series, with row numbers.
        served: One row per series that has a weather source, with its `SOURCE_KEY`.
        offers: One row per `SITE_KEY` and source that uses it, with the site's population `ratio` and the
            `length` of the source's longest series.
        tracks: One row per series and station that supplies its weather.
        weights: The population `ratio` of each covered department.
        sizes: `n_readings` and `n_stations` per `SOURCE_KEY`.
        instants: A Bloom filter of the timestamps in all timelines.
        block_rows: The maximum number of positions per track to interpolate in one task.
        longest: The length of the longest track.
        bucketed: The timeline read from its `buckets`, if it is stored bucketed by series.
    """

    settings: Settings
    readings: DataFrame
    timeline: DataFrame
    served: DataFrame
    offers: DataFrame
    tracks: DataFrame
    weights: DataFrame
    sizes: DataFrame
    instants: BloomFilter
    block_rows: int
    longest: int
    bucketed: DataFrame | None = None
    buckets: int = 0

    @classmethod
    def build(
        cls,
        inputs: Inputs,
        scope: Scope,
        targets: Sequence[str] = (),
        resolve: Callable[[Inputs], DataFrame] = current_readings,
    ) -> "Panel":
        """Build a panel from the deduplicated load and weather feeds, with `targets` added as in `build_timelines`.

        `resolve` deduplicates the weather reports. Its result is not copied, so it must be cheap to read repeatedly.
        """
        inputs.check(*get_panel_input_tables(scope))
        (readings_df, counts_df), (timeline_df, bucketed_df, n_buckets), weights_df = (
            run_concurrently(
                inputs.spark,
                lambda: _get_readings_in_scope(inputs, scope, resolve(inputs)),
                lambda: store_timelines(
                    inputs,
                    *targets,
                    only=get_series_in_scope(inputs, scope),
                    room=ROWS_PER_LOAD,
                ),
                lambda: materialize(compute_population_weights(inputs)),
            )
        )
        return replace(
            cls.of(inputs, scope, readings_df, timeline_df, weights_df, counts_df),
            bucketed=bucketed_df,
            buckets=n_buckets,
        )

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        scope: Scope,
        readings_df: DataFrame,
        timeline_df: DataFrame,
        weights_df: DataFrame,
        counts_df: DataFrame | None = None,
    ) -> "Panel":
        """Build a panel from already materialized tables, mapping stations and measures to each series.

        If `readings_df` is a subset of its regions' readings, `counts_df` must be `count_non_null` over the full set.
        """
        if counts_df is None:
            counts_df = count_non_null(readings_df, "nom_reg", inputs.settings.measures)
        (manifest_df, [max_length]), (sites_df, [n_readings]), timestamp_filter = (
            run_concurrently(
                inputs.spark,
                lambda: materialize_with_metrics(
                    _build_series_manifest(inputs, scope, counts_df, timeline_df),
                    F.max("length"),
                ),
                lambda: materialize_with_metrics(
                    join_weights(readings_df.groupBy(*SITE_KEY).count(), weights_df),
                    F.sum("count"),
                ),
                lambda: BloomFilter(timeline_df, "date_utc"),
            )
        )
        site_sources_df, tracks_df = _match_sites_to_series(
            manifest_df, sites_df.drop("count")
        )
        block_rows = task_row_limit(inputs.spark, n_readings or 0)
        size_exprs = F.sum("count").alias("n_readings"), count_distinct(
            "numer_sta"
        ).alias("n_stations")
        sizes_df = _with_source_keys(sites_df).groupBy(*SOURCE_KEY).agg(*size_exprs)
        tables = (
            readings_df,
            timeline_df,
            manifest_df,
            site_sources_df,
            tracks_df,
            weights_df,
            sizes_df,
        )
        return cls(
            inputs.settings, *tables, timestamp_filter, block_rows, max_length or 0
        )

    @property
    def manifest(self) -> DataFrame:
        """Per-series metadata: `length`, `first_year`, `last_year`, `nom_reg`, retained `measures` and `is_mapped`."""
        return self.served.drop("assigned", "bundles")

    def aligned(
        self, prune_sparse: bool = True, as_lookup: Step = lambda df: df
    ) -> DataFrame:
        """Align each reading to its `pos` in every series that uses it, pruning sparse measures if `prune_sparse`.

        Readings are matched to series only in the timestamp join, so a high-volume station shared by many metros
        yields no more rows than their timelines contain. `as_lookup` can prepare the timelines for that join.
        """
        measures = self.settings.measures if prune_sparse else ()
        readings_df = prune_sparse_columns(
            self.readings, self.offers, SITE_KEY, "measures", measures
        )
        positions_df = self.timeline.select("series", "date_utc", "pos")
        timeline_df = as_lookup(
            positions_df.join(self.served.select("series", *SOURCE_KEY), "series")
        )
        return align_observations(
            readings_df, timeline_df, SOURCE_KEY, "date_utc", ["series"], self.instants
        )

    def station_grid(self) -> DataFrame:
        """Return one row per series, station and position, filling all gaps for regions and short gaps for metros."""
        branch_dfs, _ = self._parts(None)
        return reduce(DataFrame.unionByName, branch_dfs)

    def series_weather(
        self, renormalize: bool = False, then: Step = lambda df: df
    ) -> DataFrame:
        """Return the timelines with weather columns, population-weighted for regions and unweighted for metros.

        `then` is a transform that processes each series independently. It runs while most of the data is still
        partitioned by series, so its joins and windows by series need no shuffle for that data.
        """
        return self.gathered_weather(renormalize, then)[0]

    def gathered_weather(
        self, renormalize: bool = False, then: Step = lambda df: df
    ) -> tuple[DataFrame, int]:
        """Return `series_weather` and its partition count, which is 0 if any series is too long for one partition."""

        def aggregate_stations(grid_df: DataFrame) -> DataFrame:
            metro_columns = {
                name: when(col("is_mapped"), col(name)) for name in METRO_FEATURES
            }
            grid_df = grid_df.withColumns(
                {"weight": expr("if(is_mapped, 1, ratio)"), **metro_columns}
            )
            return weighted_rollup(
                grid_df, ["pos", "series"], self._columns, "weight", renormalize
            )

        branch_dfs, n_partitions = self._parts(aggregate_stations)
        if self.longest > ROWS_PER_TASK:
            return reduce(DataFrame.unionByName, map(then, branch_dfs)), 0
        # After aggregation, even a region with many stations has only one row per position.
        return (
            then(
                reduce(
                    DataFrame.unionByName,
                    (df.repartition(n_partitions, "series") for df in branch_dfs),
                )
            ),
            n_partitions,
        )

    @property
    def _columns(self) -> list[str]:
        return [*self.settings.measures, *METRO_FEATURES]

    @property
    def _limit(self) -> Column:
        return when(col("is_mapped"), self.settings.fill_limit)

    def _parts(self, aggregate: Step | None) -> tuple[list[DataFrame], int]:
        """Return the filled or aggregated grids for large and single-task series, and the latter's partition count."""
        fits_single_task_sql = (
            f"length <= {self.block_rows} AND n_readings + n_stations * length <= {WHOLE_BLOCKS * self.block_rows}"
            f" AND (NOT is_mapped OR n_readings <= {COPIES_PER_POSITION} * length)"
        )
        series_sizes_df = self.served.join(self.sizes, SOURCE_KEY, "left").fillna(
            0, ["n_readings", "n_stations"]
        )
        estimated_rows = expr(
            f"greatest(n_readings, {1 if aggregate else 'n_stations'} * length) + length"
        )
        series_sizes_df, [n_rows, n_large] = materialize_with_metrics(
            series_sizes_df.withColumn("fits", expr(fits_single_task_sql)),
            F.sum(when(col("fits"), estimated_rows)),
            count_if(~col("fits")),
        )
        n_partitions = get_partition_count(self.served.sparkSession, n_rows or 0)
        if n_partitions <= BUCKET_HEADROOM * self.buckets:
            n_partitions = self.buckets
        branch_builders = (
            [partial(self._divided, series_sizes_df.where("NOT fits"), aggregate)]
            if n_large
            else []
        )
        if n_rows or not branch_builders:
            branch_builders.append(
                partial(
                    self._whole, series_sizes_df.where("fits"), aggregate, n_partitions
                )
            )
        return (
            run_concurrently(self.served.sparkSession, *branch_builders),
            n_partitions,
        )

    def _whole(
        self, manifest_df: DataFrame, aggregate: Step | None, n_partitions: int
    ) -> DataFrame:
        """Shuffle readings once by series, then align, interpolate, aggregate and join timestamps in the same task."""
        manifest_df, weights_df = run_concurrently(
            manifest_df.sparkSession,
            partial(
                materialize_lookup,
                manifest_df.select("series", *SOURCE_KEY, "measures"),
            ),
            partial(materialize_lookup, self.weights.select("coddep", "ratio")),
        )
        candidates_df = join_weights(
            self.readings.where(self.instants.might_contain("date_utc")), weights_df
        )
        readings_df = prune_sparse_columns(
            _with_source_keys(candidates_df),
            manifest_df,
            SOURCE_KEY,
            "measures",
            self.settings.measures,
        )
        tracks_df = filter_in_list(
            self.tracks.select("series", "numer_sta", "is_mapped", "length"),
            "series",
            manifest_df,
        )
        stored_timeline_df = (
            self.bucketed if n_partitions == self.buckets else self.timeline
        )
        timeline_df = filter_in_list(
            stored_timeline_df.where(col("length") <= self.block_rows),
            "series",
            manifest_df,
        )

        def repartition_by_series(df: DataFrame) -> DataFrame:
            return df.repartition(n_partitions, "series")

        grid_df = align_and_interpolate(
            readings_df,
            tracks_df,
            timeline_df,
            ["series"],
            "date_utc",
            self._columns,
            self._limit,
            repartition_by_series,
            self.block_rows,
        )
        return join_copartitioned(
            aggregate(grid_df) if aggregate else grid_df,
            repartition_by_series(timeline_df),
            ["series"],
            "pos",
        )

    def _divided(self, manifest_df: DataFrame, aggregate: Step | None) -> DataFrame:
        """Split each series across tasks: by timestamp for alignment, then by station and block for interpolation."""
        manifest_df, site_sources_df = run_concurrently(
            manifest_df.sparkSession,
            partial(materialize_lookup, manifest_df.select("series", *SOURCE_KEY)),
            partial(
                materialize_lookup,
                self.offers.join(manifest_df, SOURCE_KEY, "left_semi"),
            ),
        )
        timeline_df, tracks_df = (
            filter_in_list(df, "series", manifest_df)
            for df in (self.timeline, self.tracks)
        )
        grid_df = interpolate_tracks(
            _with_track_keys(
                replace(self, served=manifest_df, offers=site_sources_df).aligned(
                    as_lookup=materialize_lookup
                )
            ),
            _with_track_keys(tracks_df),
            keys=["track", "bundle"],
            columns=self._columns,
            limit=self._limit,
            carry=["series", "numer_sta", "is_mapped"],
            shuffle_by=["bundle"],
            block_rows=self.block_rows,
            longest=self.longest,
        ).drop("track", "bundle")
        return join_timeline_columns(
            aggregate(grid_df) if aggregate else grid_df,
            materialize_lookup(timeline_df),
            ["series"],
        )


def build_regional_weather(
    inputs: Inputs,
    renormalize: bool,
    targets: Sequence[str] = (),
    then: Step = lambda df: df,
) -> DataFrame:
    """Build population-weighted weather by `nom_reg` and `date_utc`, including any `targets` such as load.

    `then` is an additional per-region transform, as in `Panel.series_weather`.
    """
    return build_partitioned_regional_weather(inputs, renormalize, targets, then)[0]


def build_partitioned_regional_weather(
    inputs: Inputs, renormalize: bool, targets: Sequence[str], then: Step
) -> tuple[DataFrame, int]:
    """Return the result of `build_regional_weather` and its partition count, as in `Panel.gathered_weather`."""
    panel = Panel.build(inputs, "regions", targets)
    return panel.gathered_weather(
        renormalize, lambda df: then(df.withColumnRenamed("series", "nom_reg"))
    )


def sparse_measure_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing weather values per region and flag the measures that meet the completeness threshold."""
    inputs = Inputs(spark, data_dir)
    settings = inputs.settings
    profiles_df = null_profile(
        get_regional_readings(inputs),
        "nom_reg",
        settings.measures,
        settings.max_missing_pct,
    )
    return profiles_df.select("nom_reg", inline("profile"))


def interpolate_station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each station to its region's timeline and linearly interpolate all gaps by row position.

    Stations report less often than load is metered. Only readings that exactly match a timeline timestamp are used.
    """
    panel = Panel.build(Inputs(spark, data_dir), "regions")
    grid_df = panel.station_grid().withColumnRenamed("series", "nom_reg")
    return grid_df.select(
        "nom_reg",
        "numer_sta",
        "date_utc",
        "observed",
        *panel.settings.measures,
        "ratio",
    )


def regional_weighted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted sum of each region's interpolated readings, used as model input.

    The result is a sum, not a mean. `ratio_sum` shows how far the weights are from summing to one.
    """
    inputs = Inputs(spark, data_dir)
    return build_regional_weather(inputs, renormalize=False).selectExpr(
        "nom_reg",
        "date_utc",
        *inputs.settings.measures,
        "n_members AS n_stations",
        "weight_sum AS ratio_sum",
    )


def regional_weather_renormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's population-weighted mean weather in physical units.

    Dividing by the sum of contributing weights removes the bias from non-reporting stations and double-counted weights.
    """
    inputs = Inputs(spark, data_dir)
    return build_regional_weather(inputs, renormalize=True).selectExpr(
        "nom_reg",
        "date_utc",
        *inputs.settings.measures,
        "temp_c_weight AS temp_ratio_sum",
    )


def metro_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted weather from each metro's assigned station, leaving long outages as null."""
    panel = Panel.build(Inputs(spark, data_dir), "metros")
    return panel.station_grid().selectExpr(
        "series AS metro", "date_utc", *panel.settings.measures, *METRO_FEATURES
    )
