"""Roll back to an earlier model version when the current one underperforms, lacks input features or is missing."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    nanvl,
    sqrt,
    struct,
    when,
)

from loadloom.models.history import read_model_versions
from loadloom.models.scoring import compute_model_errors
from loadloom.models.store import (
    conform_to_model_schema,
    has_required_features,
    open_model_store,
    scaled_feature_names,
)
from loadloom.plans.features.dataset import Dataset
from loadloom.settings import TARGET
from loadloom.sources.scratch import materialize_with_metrics, scratch_scope
from loadloom.sources.table import Table

ROLLBACK_TOLERANCE = 0.02
# Maximum number of model versions per series that a task holds in memory, at up to 1 MB each.
VERSIONS_PER_BATCH = 32
_VERSION_KEY = ["series", "version"]


def score_versions(
    versions_df: DataFrame,
    eval_df: DataFrame,
    scalers_df: DataFrame,
    versions_at_once: int = VERSIONS_PER_BATCH,
) -> DataFrame:
    """Return each `series` and `version` with its `is_current` flag and `rmse_mw` over `n_rows` complete rows.

    As in forecasting, each model uses its saved scalers, falling back to the series' current ones in `scalers_df`.
    Errors are therefore compared in MW. They are null if there are no rows or the series lacks a required feature.
    """
    current_scalers_df = scalers_df.select(
        "series",
        col("scalers").alias("present"),
        scaled_feature_names().alias("available"),
    )
    effective_scalers = when(
        has_required_features(scaled_feature_names()), col("scalers")
    ).otherwise(col("present"))
    compatible_df = versions_df.join(current_scalers_df, "series").where(
        has_required_features(col("available"))
    )
    compatible_df = compatible_df.withColumns(
        {"scalers": effective_scalers, "candidate": col("version")}
    )
    compatible_df, (max_version,) = materialize_with_metrics(
        compatible_df, F.max("version")
    )
    batches = (
        compatible_df.where(
            col("version").between(batch_start, batch_start + versions_at_once - 1)
        )
        for batch_start in range(1, (max_version or 1) + 1, versions_at_once)
    )
    errors_df = reduce(
        DataFrame.union,
        (compute_model_errors(eval_df, batch_df) for batch_df in batches),
    )
    rmse_mw = (sqrt("mse") * col("scalers")[TARGET].scale).alias("rmse_mw")
    scores_df = errors_df.join(compatible_df, ["series", "candidate"]).select(
        *_VERSION_KEY, "n_rows", rmse_mw
    )
    return versions_df.select(*_VERSION_KEY, "is_current").join(
        scores_df, _VERSION_KEY, "left"
    )


def choose_versions(
    scores_df: DataFrame, tolerance: float = ROLLBACK_TOLERANCE
) -> DataFrame:
    """Return each series' current and chosen model versions, their errors and the rollback `outcome`.

    The outcome is "kept" if the current error is within the relative `tolerance` of the minimum, or "unscored" if no
    version has a score. Otherwise the best version is chosen, breaking ties by latest version, and the outcome is
    "replaced_worse", "replaced_unusable" or "replaced_missing". NaN errors are treated as null.
    """
    rmse = nanvl("rmse_mw", lit(None).cast("double"))
    is_current = col("is_current")
    summary_df = scores_df.groupBy("series").agg(
        count("*").alias("n_versions"),
        F.max(when(is_current, col("version"))).alias("current_version"),
        F.max(when(is_current, rmse)).alias("current_rmse_mw"),
        F.min(rmse).alias("least"),
        min_by("version", when(rmse.isNotNull(), struct(rmse, -col("version")))).alias(
            "best"
        ),
    )
    outcome = (
        when(isnull("least"), "unscored")
        .when(isnull("current_version"), "replaced_missing")
        .when(isnull("current_rmse_mw"), "replaced_unusable")
        .when(col("current_rmse_mw") > col("least") * (1 + tolerance), "replaced_worse")
        .otherwise("kept")
    )
    return summary_df.withColumn("outcome", outcome).selectExpr(
        "series",
        "n_versions",
        "outcome",
        "current_version",
        "current_rmse_mw",
        "if(outcome LIKE 'replaced%', best, current_version) AS chosen_version",
        "if(outcome LIKE 'replaced%', least, current_rmse_mw) AS chosen_rmse_mw",
    )


def roll_back_models(
    dataset: Dataset,
    folder: str,
    since: datetime | None = None,
    tolerance: float = ROLLBACK_TOLERANCE,
) -> DataFrame:
    """Score every version in the folder's `models` store and restore the best for each series that needs a rollback.

    Writes `version_scores` (from `score_versions`) and `rollback_report` (from `choose_versions`), and returns the
    report. Restored models are appended unchanged in a single batch. Idempotent: a second run restores nothing.

    Args:
        since: Score only history at or after this timestamp. Loads held out from all versions are the fairest test.
    """
    spark = dataset.history.sparkSession
    store = open_model_store(spark, f"{folder}/models")
    versions_df = read_model_versions(store)
    eval_df = (
        dataset.history
        if since is None
        else dataset.history.where(col("date_utc") >= lit(since))
    )
    with scratch_scope(spark):
        scores_df = Table(spark, f"{folder}/version_scores").overwrite(
            score_versions(versions_df, eval_df, dataset.scalers)
        )
    report_df = Table(spark, f"{folder}/rollback_report").overwrite(
        choose_versions(scores_df, tolerance)
    )
    to_restore_df = report_df.where("outcome LIKE 'replaced%'").selectExpr(
        "series", "chosen_version AS version"
    )
    if not to_restore_df.isEmpty():
        store.append(
            conform_to_model_schema(
                versions_df.join(to_restore_df, _VERSION_KEY, "left_semi")
            )
        )
    return report_df
