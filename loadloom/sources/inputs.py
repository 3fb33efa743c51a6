"""The raw input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from loadloom.functions.numeric import nan_to_null
from loadloom.session import run_concurrently, apply_runtime_defaults
from loadloom.settings import Settings
from loadloom.sources.files import Location

SETTINGS_FILE = "settings.json"
LAYERS_TYPE = (
    "array<struct<weight: array<float>, bias: array<float>, gamma: array<float>, beta: array<float>,"
    " run_mean: array<float>, run_var: array<float>>>"
)
_CENSUS_COUNTS_SCHEMA = "nbarr int, nbcan int, nbcom int, pmun bigint, ptot bigint"

# Tables may have additional columns. `{measures}` is a placeholder for `Settings.measures`.
SCHEMAS = {
    "weather_obs": (
        "obs_id bigint, date_utc timestamp_ltz, numer_sta string, code_dep string, nom_reg string,"
        " code_reg string, {measures}, mois_de_l_annee int, latitude double, longitude double, dd int,"
        " temps_present string, received_at timestamp_ltz"
    ),
    "load_history": (
        "load_id bigint, series string, date_utc timestamp_ltz, load_mw double, received_at timestamp_ltz"
    ),
    "national_load": "date_utc timestamp_ltz, load_mw double",
    "load_files": "file_id bigint, line_no int, file_name string, line_text string",
    "departments": f"codreg string, reg string, coddep string, dep string, {_CENSUS_COUNTS_SCHEMA}",
    "region_census": f"codreg string, reg string, {_CENSUS_COUNTS_SCHEMA}",
    "covered_departments": "coddep string",
    "metro_stations": "metro string, nom_reg string, numer_sta string",
    "saved_models": (
        f"series string, saved_at timestamp_ltz, feature_names array<string>, layers {LAYERS_TYPE}"
    ),
    "school_holidays": (
        "date_day date, vacances_zone_a boolean, vacances_zone_b boolean, vacances_zone_c boolean"
    ),
    "forecast_horizon": "date_utc timestamp_ltz",
    "forecast_template": "row_no bigint, date_text string, remark string",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


class SchemaError(ValueError):
    """Raised when a table or file does not match its declared schema."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, replacing NaN with null in double columns."""
    return df.select(
        *(
            (
                nan_to_null(field.name).alias(field.name)
                if field.dataType == DoubleType()
                else field.name
            )
            for field in schema
        )
    )


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from a Parquet table, failing fast if one is missing or has the wrong type.

    Passing the schema to the reader is not enough: Spark would fill a missing column with nulls.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return conform_to_schema(df, schema)


def get_table_schema(name: str, settings: Settings = Settings()) -> StructType:
    """Return the declared schema of an input table."""
    measures_ddl = ", ".join(f"{measure} double" for measure in settings.measures)
    return StructType.fromDDL(SCHEMAS[name].format(measures=measures_ddl))


def read_settings(spark: SparkSession, folder: str) -> Settings:
    """Read the settings file in `folder`, or return the defaults if there is none."""
    settings_file = Location(spark, f"{folder}/{SETTINGS_FILE}")
    return (
        Settings.from_json(settings_file.read_text())
        if settings_file.exists()
        else Settings()
    )


class Inputs:
    """A folder of `<table>.parquet` inputs and their settings, by default from its `settings.json` if any."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = apply_runtime_defaults(spark)
        self.folder = folder
        self.settings = settings or read_settings(spark, folder)
        self._tables = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = get_table_schema(name, self.settings)
            self._tables[name] = scan_parquet(self.spark, self.path(name), schema)
        return self._tables[name]

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def check(self, *names: str) -> "Inputs":
        """Validate table schemas eagerly, so a mismatch fails a long job before it does any work."""
        run_concurrently(
            self.spark,
            *(
                partial(self.__getitem__, name)
                for name in names
                if name not in self._tables
            ),
        )
        return self

    def replacing(
        self, settings: Settings | None = None, **tables: DataFrame
    ) -> "Inputs":
        """Return a copy with the given settings or tables overridden."""
        return Inputs(
            self.spark,
            self.folder,
            settings or self.settings,
            {**self._tables, **tables},
        )

    def measuring(self, *measures: str) -> "Inputs":
        """Return a copy pruned to the given measures, to avoid shuffling and storing unused columns."""
        weather = self["weather_obs"].drop(
            *(name for name in self.settings.measures if name not in measures)
        )
        return self.replacing(
            replace(self.settings, weather_measures=measures, site_measures=()),
            weather_obs=weather,
        )
