"""Version history of a model store. Superseded models remain in their run and batch partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    isnull,
    lag,
    lead,
    map_entries,
    row_number,
    when,
    xxhash64,
)

from loadloom.models.store import (
    MODEL_COLUMNS,
    conform_to_model_schema,
    count_trainable_params,
)
from loadloom.operators.relational import filter_in_list
from loadloom.operators.versions import get_latest_records
from loadloom.sources.files import Location
from loadloom.sources.table import Table

_HISTORY_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in (MODEL_COLUMNS | {"run": "long", "batch": "long"}).items()
)
_VERSION_ORDER = ("run", "batch")


def _scan_runs(store: Table, runs: Sequence[int]) -> DataFrame:
    if not runs:
        raise FileNotFoundError(f"no finished write in {store.path}")
    reader = store.spark.read.schema(_HISTORY_SCHEMA).option("basePath", store.path)
    return reader.parquet(*(f"{store.path}/run={run}" for run in runs))


def read_model_versions(store: Table) -> DataFrame:
    """Read every model version in a store, with its `run`, `batch` and `is_current` flag.

    `version` numbers each series' models from 1, so numbering restarts after a retention job deletes old runs. A series
    missing from the latest run has no current model.
    """
    runs = store.runs()
    version_window = Window.partitionBy("series").orderBy(*_VERSION_ORDER)
    versions = _scan_runs(store, runs).withColumn(
        "version", row_number().over(version_window)
    )
    return versions.withColumn(
        "is_current",
        isnull(lead("run").over(version_window)) & (col("run") == runs[-1]),
    )


def model_history(store: Table) -> DataFrame:
    """Return one summary row per version, with the features `gained` and `lost` since the previous version.

    `same_as` is the earliest prior version with identical features, scalers and weights (e.g. after a restore) or null.
    """
    digest = xxhash64("feature_names", map_entries("scalers"), "layers").alias("digest")
    summary_cols = (
        "series",
        "version",
        "in_run",
        "in_batch",
        "is_current",
        "saved_at",
        "holdout_mse",
    )
    versions = read_model_versions(store).withColumnsRenamed(
        {"run": "in_run", "batch": "in_batch"}
    )
    versions = versions.select(
        *summary_cols,
        "feature_names",
        count_trainable_params().alias("n_params"),
        digest,
    )
    previous_features = lag("feature_names").over(
        Window.partitionBy("series").orderBy("version")
    )
    first_identical_version = F.min("version").over(
        Window.partitionBy("series", "digest")
    )
    return versions.select(
        *summary_cols,
        "n_params",
        array_except("feature_names", previous_features).alias("gained"),
        array_except(previous_features, "feature_names").alias("lost"),
        when(first_identical_version < col("version"), first_identical_version).alias(
            "same_as"
        ),
    )


def read_models_as_of(store: Table, run: int, batch: int) -> DataFrame:
    """Read the models that were current right after a batch, for example to reproduce that day's forecast."""
    if not Location(store.spark, f"{store.path}/run={run}/batch={batch}").exists():
        raise FileNotFoundError(f"{store.path} has no batch {batch} in run {run}")
    return conform_to_model_schema(
        get_latest_records(
            _scan_runs(store, [run]).where(col("batch") <= batch), ["series"], "batch"
        )
    )


def restore_models(
    store: Table, run: int, batch: int, series: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Roll the models back to their state as of a batch, and return the models written.

    Without `series`, the whole store is rolled back, so series added since lose their model. Otherwise, only the listed
    series that had a model at that point change. The models are written as new versions, so a restore can be undone.
    """
    snapshot = read_models_as_of(store, run, batch)
    return (
        store.overwrite(snapshot)
        if series is None
        else store.append(filter_in_list(snapshot, "series", series))
    )
