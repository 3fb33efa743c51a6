"""Pre-training feature diagnostics: drift and correlation with the target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from loadloom.functions.numeric import CONSTANT_SPREAD_THRESHOLD
from loadloom.operators.scaling import stddev_scale
from loadloom.plans.features.build import build_features
from loadloom.plans.features.dataset import split_history_and_horizon
from loadloom.settings import TARGET
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import materialize

# How far a value may exceed the historical range before it counts as out of range.
RANGE_TOLERANCE = 1e-6
_KEY = ["feature", "series"]


def _unpivot_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Unpivot to `feature` (index) and `value` rows, as aggregating all features at once is too wide for codegen."""
    return df.select(
        "series", TARGET, posexplode(array(*feature_names)).alias("feature", "value")
    )


def _feature_name(feature_names: Sequence[str]) -> Column:
    return lit(list(feature_names))[col("feature")].alias("feature_name")


def horizon_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report horizon feature values that are missing or outside the range of the training data.

    `mean_shift` is the horizon mean minus the history mean, in standard deviations.
    """
    features = build_features(Inputs(spark, data_dir)).materialized()
    feature_names = features.settings.features
    value = col("value")
    history_df, horizon_df = (
        _unpivot_features(df, feature_names)
        for df in split_history_and_horizon(features)
    )
    range_aggs = F.min(value).alias("low"), F.max(value).alias("high")
    scaler_aggs = avg(value).alias("center"), stddev_scale(value).alias("scale")
    history_stats_df = materialize(
        history_df.where(value.isNotNull())
        .groupBy(*_KEY)
        .agg(*range_aggs, *scaler_aggs)
    )

    range_excess = greatest(col("low") - value, value - col("high"))
    count_aggs = {
        "n_present": count(value),
        "n_missing": count_if(value.isNull()),
        "n_outside": count_if(range_excess > RANGE_TOLERANCE),
    }
    mean_shift = avg((value - col("center")) / col("scale")).alias("mean_shift")
    drift_df = (
        horizon_df.join(history_stats_df, _KEY)
        .groupBy(*_KEY)
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()), mean_shift)
    )
    report_df = history_stats_df.join(drift_df, _KEY, "left").fillna(
        0, list(count_aggs)
    )
    return report_df.select(
        "series", _feature_name(feature_names), *count_aggs, "mean_shift"
    )


def feature_residual_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation and univariate slope (MW per unit) against each series' residual."""
    features = build_features(Inputs(spark, data_dir))
    feature_names = features.settings.features
    history_df, _ = split_history_and_horizon(features)
    feature_stddev, target_stddev = (
        when(stddev_pop(name) >= CONSTANT_SPREAD_THRESHOLD, stddev_pop(name))
        for name in ("value", TARGET)
    )
    covariance = covar_pop("value", TARGET)
    return (
        _unpivot_features(history_df, feature_names)
        .where(col("value").isNotNull())
        .groupBy(*_KEY)
        .agg(
            count("*").alias("n_rows"),
            (covariance / (feature_stddev * target_stddev)).alias("correlation"),
            (covariance / (feature_stddev * feature_stddev)).alias("slope"),
        )
        .select(
            "series", _feature_name(feature_names), "n_rows", "correlation", "slope"
        )
    )
