"""Prepare features as model input: feature vectors, scalers and the holdout split."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct, when

from loadloom.operators.holdout import split_holdout
from loadloom.operators.quality import assemble_features
from loadloom.operators.relational import split_by_time
from loadloom.operators.scaling import fit_standard_scalers, standardize, unstandardize
from loadloom.plans.features.build import Features, build_features
from loadloom.settings import TARGET
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import (
    materialize,
    materialize_lookup,
    resolve_output_folder,
    scratch_scope,
)
from loadloom.sources.table import Table


def split_history_and_horizon(features: Features) -> tuple[DataFrame, DataFrame]:
    """Return the complete rows up to the cutoff and all rows after it, with only the model input columns."""
    settings = features.settings
    matrix_df = features.matrix().select(
        "series", "date_utc", *settings.features, TARGET
    )
    return split_by_time(matrix_df, "date_utc", settings.cutoff)


def fit_history_scalers(features: Features) -> DataFrame:
    """Return the row count and the feature and target scalers of each series that has complete history rows."""
    history_df, _ = split_history_and_horizon(features)
    return fit_standard_scalers(
        history_df, ["series"], [*features.settings.features, TARGET]
    )


def get_scalers_and_horizon(features: Features) -> tuple[DataFrame, DataFrame]:
    """Return the `fit_history_scalers` result and the horizon rows in one pass, without persisting the history."""
    columns = [*features.settings.features, TARGET]
    # Each series' history is one group. Each horizon row is its own group, so it survives the aggregation unchanged.
    matrix_df = features.matrix().withColumn(
        "_later", when(~col("is_history"), struct("date_utc", *columns))
    )
    grouped_df = fit_standard_scalers(matrix_df, ["series", "_later"], columns)
    scalers_expr = "if(_later IS NULL, scalers, NULL) AS scalers"
    stored_df = features.store(
        grouped_df.selectExpr("series", "n_rows", scalers_expr, "_later.*")
    )
    scalers_df = materialize(
        stored_df.where("date_utc IS NULL").select("series", "n_rows", "scalers")
    )
    return scalers_df, stored_df.where("date_utc IS NOT NULL").drop("n_rows", "scalers")


@dataclass(frozen=True)
class Dataset:
    """Input for training and scoring: unscaled `history` and `horizon` rows, and per-series `scalers`."""

    features: Features
    history: DataFrame
    horizon: DataFrame
    scalers: DataFrame

    @classmethod
    def of(cls, features: Features) -> "Dataset":
        """Create a dataset from features, which should be stored or materialized as they are read several times."""
        return cls(
            features,
            *split_history_and_horizon(features),
            materialize(fit_history_scalers(features)),
        )

    @classmethod
    def build(cls, inputs: Inputs, include_horizon: bool = True) -> "Dataset":
        """Build a dataset from the raw tables. If `include_horizon` is false, only history rows are materialized."""
        features = build_features(inputs)
        return cls.of(
            (
                features if include_horizon else features.complete_history()
            ).materialized()
        )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the ordered, series-specific feature vector and the label for each row.

    Incomplete history rows are dropped. All horizon rows are kept, with nulls for missing values.
    """
    vector_cols = ("feature_names", "features")
    matrix_df = build_features(Inputs(spark, data_dir), carry=vector_cols).matrix(
        *vector_cols
    )
    return matrix_df.select(
        "series", "date_utc", "is_history", *vector_cols, col(TARGET).alias("label")
    )


def fit_scalers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the center and scale of each series' features and target on its history. Writes `scalers`."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/scalers")
    with scratch_scope(spark):
        fitted_df = fit_history_scalers(build_features(Inputs(spark, data_dir)))
        scalers_df = fitted_df.select(
            "series", explode("scalers").alias("column_name", "scaler"), "n_rows"
        )
        return table.overwrite(
            scalers_df.select("series", "column_name", "n_rows", "scaler.*")
        )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert history and horizon to z-scores with scalers fitted on the history, and convert the label back to MW."""
    dataset = Dataset.build(Inputs(spark, data_dir))
    feature_names = dataset.features.settings.features
    scaled_df = standardize(
        dataset.features.matrix(), dataset.scalers, ["series"], [*feature_names, TARGET]
    )
    manifest_df = materialize_lookup(
        dataset.features.manifest.select("series", "feature_names")
    )
    return assemble_features(
        scaled_df, manifest_df, ["series"], "feature_names", feature_names
    ).select(
        "series",
        "date_utc",
        "is_history",
        col("features").alias("scaled_features"),
        col(TARGET).alias("scaled_label"),
        unstandardize(col(TARGET), TARGET).alias("restored_label"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of each series' complete history rows. The split is deterministic across runs."""
    features = build_features(Inputs(spark, data_dir))
    history_df, _ = split_history_and_horizon(features)
    timestamps_df = features.store(history_df.select("series", "date_utc"))
    return split_holdout(
        timestamps_df, ["series"], "date_utc", bucketed=features.tasks > 0
    )
