"""Overwrite the stored features only if the new ones pass the data quality checks for training and forecasting.

A truncated or empty feed still builds without an error, and would otherwise leave every model with missing rows.
"""

from collections.abc import Sequence
from contextlib import suppress
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadloom.plans.features.build import FeatureStore, build_features
from loadloom.settings import TARGET
from loadloom.sources.gate import Expectation, ExpectationValidator, ExpectationError
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import resolve_output_folder, scratch_scope
from loadloom.sources.table import Table


def build_feature_expectations(
    store: FeatureStore, max_missing_pct: float, max_shrink_pct: float
) -> list[Expectation]:
    """Build the expectations for the store's next write. The current row count is read from its manifest."""
    (stored_row_count,) = (
        store.manifest.read().agg(F.sum("length")).first() if store.exists() else (0,)
    )
    history_filter = f"date_utc <= TIMESTAMP_LTZ '{store.settings.cutoff.isoformat()}'"
    return [
        Expectation(
            "keeps_its_size",
            min_rows=max(
                ceil((stored_row_count or 0) * (100 - max_shrink_pct) / 100), 1
            ),
        ),
        Expectation(
            "history_has_target",
            f"{TARGET} IS NOT NULL",
            history_filter,
            max_missing_pct,
        ),
        Expectation(
            "history_is_complete", "is_complete", history_filter, max_missing_pct
        ),
        Expectation(
            "horizon_has_baseline",
            "baseline IS NOT NULL",
            f"NOT {history_filter}",
            max_missing_pct,
        ),
        Expectation(
            "horizon_is_complete",
            "is_complete",
            f"NOT {history_filter}",
            max_missing_pct,
        ),
    ]


def release_features(
    inputs: Inputs, store: FeatureStore, expectations: Sequence[Expectation]
) -> DataFrame:
    """Build all features and store them if they pass validation. Returns the results with a `released` flag."""
    validator = ExpectationValidator(expectations, example="series")
    with scratch_scope(inputs.spark), suppress(ExpectationError):
        store.overwrite(build_features(inputs), validator)
    return validator.report(inputs.spark).withColumn(
        "released", lit(all(result["passed"] for result in validator.findings()))
    )


def release_checked_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_missing_pct: float = 25.0,
    max_shrink_pct: float = 10.0,
) -> DataFrame:
    """Rebuild the stored features, but keep the old ones if too many rows are missing, incomplete or lack a target.

    The result has one row per expectation, with an `example` of a failing series, and is appended as a batch to
    `feature_checks`. Completeness is evaluated only on the features that each series has.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    store = FeatureStore(spark, folder, inputs.settings)
    report_df = release_features(
        inputs,
        store,
        build_feature_expectations(store, max_missing_pct, max_shrink_pct),
    )
    return Table(spark, f"{folder}/feature_checks").append(report_df)
