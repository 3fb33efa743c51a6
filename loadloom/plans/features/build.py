"""Build feature tables with one row per series and timestamp from the raw input tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_intersect, col, concat, expr, lit, when

from loadloom.functions.calendar import (
    CYCLES,
    SLOT_COLUMNS,
    calendar_fields,
    cyclic_encode,
    season_flag,
    weekend_flags,
)
from loadloom.functions.numeric import min_max_scale
from loadloom.operators.baseline import with_baseline
from loadloom.operators.quality import assemble_features
from loadloom.operators.relational import filter_in_list, split_by_time
from loadloom.operators.scaling import minmax_scale
from loadloom.plans.current import (
    resolve_reports,
    series_instants,
    write_discarded_loads,
    with_school_holidays,
)
from loadloom.plans.weather.panel import Panel, Scope, get_panel_input_tables
from loadloom.session import run_concurrently
from loadloom.settings import (
    CYCLIC_FEATURES,
    DAY_FLAGS,
    HOLIDAY_FLAGS,
    METRO_FEATURES,
    TARGET,
    Settings,
)
from loadloom.sources.gate import ExpectationValidator
from loadloom.sources.inputs import Inputs, read_settings
from loadloom.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_lookup,
    resolve_output_folder,
    scratch_scope,
)
from loadloom.sources.table import Table

_IS_TRAINING_ROW = f"is_complete AND {TARGET} IS NOT NULL"


@dataclass(frozen=True)
class Features:
    """Feature rows for multiple series, with a manifest of the columns that apply to each.

    Attributes:
        rows: One row per series and timestamp. Columns that do not apply to a series are null for it,
            and `is_complete` is true if all of the series' own features are non-null.
        manifest: The manifest of the weather `Panel`, with each series' ordered `feature_names`.
        tasks: The partition count if each series is computed in a single partition, otherwise 0.
        buckets: The bucket count if the rows are read bucketed by series and each series fits in a task, otherwise 0.
    """

    settings: Settings
    rows: DataFrame
    manifest: DataFrame
    tasks: int = 0
    buckets: int = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize rows derived per series from these features, bucketed if they are partitioned by series."""
        return (
            materialize_bucketed(df, ["series"], self.tasks)[1]
            if self.tasks
            else materialize(df)
        )

    def gather(self, other_df: DataFrame) -> DataFrame:
        """Co-partition another DataFrame, such as models, with the feature rows.

        Spark would otherwise shuffle whichever side has fewer partitions.
        """
        num_partitions = self.tasks or self.buckets
        return (
            other_df.repartition(num_partitions, "series")
            if num_partitions
            else other_df
        )

    def materialized(self) -> "Features":
        """Materialize the model input columns for jobs that read them several times.

        Rows partitioned by series are stored in buckets, so they can be joined to their models without another shuffle.
        """
        model_input_df = self.rows.select(
            "series", "date_utc", "is_complete", *self.settings.features, TARGET
        )
        return Features(
            self.settings, self.store(model_input_df), self.manifest, buckets=self.tasks
        )

    def complete_history(self) -> "Features":
        """Keep only the historical rows that are usable for training or evaluation."""
        history, _ = split_by_time(self.rows, "date_utc", self.settings.cutoff)
        return replace(self, rows=history.where(_IS_TRAINING_ROW))

    def matrix(self, *extra_cols: str) -> DataFrame:
        """Return the features as doubles for complete historical rows (`is_history`) and all rows after the cutoff."""
        feature_exprs = (f"double({name}) AS {name}" for name in self.settings.features)
        return (
            self.rows.withColumn(
                "is_history", col("date_utc") <= lit(self.settings.cutoff)
            )
            .where(f"NOT is_history OR ({_IS_TRAINING_ROW})")
            .selectExpr(
                "series", "date_utc", "is_history", *feature_exprs, TARGET, *extra_cols
            )
        )


class FeatureStore:
    """Persists `Features` in the `features` and `feature_manifest` tables. The manifest is written last.

    With `split`, the output is partitioned into one directory per series and sorted by time. This suits tools
    that read one series at a time, but produces many small files when there are many series.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings, split: bool = False
    ):
        layout = {"split_by": "series", "sort_by": ["date_utc"]} if split else {}
        self.settings = settings
        self.rows = Table(
            spark, f"{folder}/features", key=["series"], grouped=True, **layout
        )
        self.manifest = Table(spark, f"{folder}/feature_manifest", key=["series"])

    def exists(self) -> bool:
        return self.manifest.exists()

    def read(self) -> Features:
        (df, num_buckets), manifest = (
            self.rows.read_bucketed(),
            self.manifest.read().where(col("length") > 0),
        )
        if len(self.manifest.batches()) > 1:
            df = filter_in_list(df, "series", manifest)
        return Features(self.settings, df, manifest, buckets=num_buckets)

    def overwrite(
        self,
        features: Features,
        gate: ExpectationValidator | None = None,
        bucketed: bool = False,
    ) -> Features:
        """Overwrite both tables. `bucketed` keeps any partitioning by series, so training and scoring avoid a shuffle."""
        num_buckets = features.tasks if bucketed else 0
        df = self.rows.overwrite(
            features.rows, gate=gate, gathered=features.tasks > 0, buckets=num_buckets
        )
        return Features(self.settings, df, self.manifest.overwrite(features.manifest))

    def replace_series(self, series_df: DataFrame, features: Features) -> None:
        """Upsert the listed series, leaving others unchanged. Those missing from `features` get a length of 0."""
        self.rows.append(features.rows)
        self.manifest.append(
            series_df.select("series")
            .join(features.manifest, "series", "left")
            .fillna(0, "length")
        )


def with_calendar(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the calendar fields of each timestamp and the cyclic, weekend, winter and holiday features."""
    cyclic_cols = {
        name: cyclic_encode(col(field), period)
        for name, (field, period) in CYCLES.items()
    }
    flag_cols = {
        **weekend_flags(col("iso_weekday")),
        "is_winter": season_flag(col("utc_month")),
    }
    return with_school_holidays(
        df.withColumns(calendar_fields("date_utc")).withColumns(
            cyclic_cols | flag_cols
        ),
        inputs,
    )


def get_timeline_targets(settings: Settings) -> list[str]:
    """Return the columns that `build_panel_features` requires on a panel's timeline."""
    return ["load_mw"] if settings.zero_fill else ["baseline", TARGET]


def _with_zero_filled_targets(df: DataFrame, panel: Panel) -> DataFrame:
    """Weight each region's load and fill its null weighted sums with 0, then derive the targets."""
    filled_cols = {
        name: expr(
            f"if(NOT is_mapped AND array_contains(measures, '{name}'), nvl({name}, 0), {name})"
        )
        for name in panel.settings.measures
    }
    weighted_load = expr("if(is_mapped, load_mw, nvl(load_mw * weight_sum, 0))")
    df = df.join(
        materialize_lookup(panel.manifest.select("series", "measures", "is_mapped")),
        "series",
    )
    df = df.withColumns(
        {**filled_cols, "load_mw": weighted_load, **calendar_fields("date_utc")}
    )
    return with_baseline(df.drop("measures", "is_mapped"), ["series"], "load_mw")


def build_panel_features(
    panel: Panel, inputs: Inputs, carry: Sequence[str] = ()
) -> Features:
    """Combine weather, calendar and target columns. The panel must include the `get_timeline_targets` columns.

    `carry` lists extra columns to include: manifest columns, or `features`, the vector of a series' own features.
    """
    settings = inputs.settings
    shared_features = [
        name
        for name in settings.features
        if name not in (*settings.measures, *METRO_FEATURES)
    ]
    feature_names = concat(
        array_intersect("measures", lit(list(settings.weather_measures))),
        when(col("is_mapped"), lit(list(METRO_FEATURES))).otherwise(array()),
        lit(shared_features),
    )
    manifest = panel.manifest.withColumn("feature_names", feature_names)
    lookup_cols = {"series", "first_year", "last_year", "feature_names", *carry}
    lookup_df = materialize_lookup(
        manifest.select(*(name for name in manifest.columns if name in lookup_cols))
    )

    year_scaled = min_max_scale(
        col("utc_year"), col("first_year"), col("last_year")
    ).alias("year_scaled")
    extra_cols = (
        *settings.site_measures,
        "utc_year",
        year_scaled,
        "is_complete",
        *carry,
    )

    def add_features(df: DataFrame) -> DataFrame:
        df = with_calendar(
            _with_zero_filled_targets(df, panel) if settings.zero_fill else df, inputs
        )
        df = assemble_features(
            df, lookup_df, ["series"], "feature_names", settings.features
        )
        return df.select(
            "series", "date_utc", "pos", *extra_cols, *settings.features, TARGET
        )

    features_df, num_partitions = panel.gathered_weather(then=add_features)
    return Features(settings, features_df, manifest, num_partitions)


def get_feature_input_tables(scope: Scope = "all") -> list[str]:
    """Return the names of the input tables required to build features."""
    return [*get_panel_input_tables(scope), "school_holidays"]


def build_features(
    inputs: Inputs, scope: Scope = "all", carry: Sequence[str] = ()
) -> Features:
    """Build features for regions with readings, metros with a station, or both, depending on `scope`."""
    inputs.check(*get_feature_input_tables(scope))
    return build_panel_features(
        Panel.build(inputs, scope, get_timeline_targets(inputs.settings)), inputs, carry
    )


def prepare_features(inputs: Inputs, folder: str) -> FeatureStore:
    """Build the features of all series and store them for training and forecasting."""
    store = FeatureStore(inputs.spark, folder, inputs.settings)
    with scratch_scope(inputs.spark):
        store.overwrite(build_features(inputs), bucketed=True)
    return store


def get_feature_table_columns(settings: Settings, metro: bool) -> list[str]:
    """Return the value columns of a published region or metro feature table, with the target last."""
    metro_cols, year_col = (
        (METRO_FEATURES, "utc_year") if metro else ((), "year_scaled")
    )
    return [
        *settings.measures,
        *metro_cols,
        *HOLIDAY_FLAGS,
        *CYCLIC_FEATURES,
        year_col,
        *DAY_FLAGS,
        "baseline",
        TARGET,
    ]


def _build_feature_table(inputs: Inputs, scope: Scope, **panel_options) -> Features:
    features = build_panel_features(
        Panel.build(
            inputs, scope, get_timeline_targets(inputs.settings), **panel_options
        ),
        inputs,
    )
    columns = get_feature_table_columns(inputs.settings, metro=scope == "metros")
    return replace(features, rows=features.rows.select("series", "date_utc", *columns))


def _publish_feature_table(
    inputs: Inputs, scope: Scope, output_dir: str | None
) -> DataFrame:
    spark = inputs.check(*get_feature_input_tables(scope)).spark
    folder = f"{resolve_output_folder(spark, output_dir)}/{scope}"
    store = FeatureStore(spark, folder, inputs.settings, split=True)
    resolve_fn = partial(resolve_reports, folder=folder)
    with scratch_scope(spark):
        stored_features, _ = run_concurrently(
            spark,
            lambda: store.overwrite(
                _build_feature_table(inputs, scope, resolve=resolve_fn)
            ),
            lambda: write_discarded_loads(inputs, folder),
        )
    return stored_features.rows


def build_regional_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each region's feature table from its population-weighted weather, the calendar and its load.

    Under `regions`, this writes the features partitioned by series, each series' retained measures, and the
    duplicate and superseded input rows.
    """
    return _publish_feature_table(Inputs(spark, data_dir), "regions", output_dir)


def build_metro_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each metro's feature table from its single weather station, the calendar and its load.

    Rows without weather data are kept. Writes the same tables as `build_regional_features`, under `metros`.
    """
    return _publish_feature_table(Inputs(spark, data_dir), "metros", output_dir)


def zero_filled_regional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional features with `Settings.zero_fill`, for comparison with existing zero-filled tables."""
    settings = replace(read_settings(spark, data_dir), zero_fill=True)
    return _build_feature_table(Inputs(spark, data_dir, settings), "regions").rows


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar, cyclic, weekend, winter and school holiday features of every series, in UTC."""
    inputs = Inputs(spark, data_dir)
    df = materialize(series_instants(inputs).drop("load_mw"))
    df = df.withColumn("utc_year", calendar_fields("date_utc")["utc_year"])
    derived_cols = (*CYCLIC_FEATURES, *DAY_FLAGS, "year_scaled", *HOLIDAY_FLAGS)
    features_df = with_calendar(
        minmax_scale(df, ["series"], "utc_year", "year_scaled"), inputs
    )
    return features_df.select(
        "series", "date_utc", "utc_year", "utc_month", *SLOT_COLUMNS, *derived_cols
    )
