"""Apply each series' model to its rows.

A model can be a megabyte in size, so it is neither joined onto rows nor broadcast. Rows and models are
cogrouped instead. A large series is split into shards, and its model is replicated to each shard.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.models.network import predict
from loadloom.operators.relational import cogroup
from loadloom.operators.skew import ROWS_PER_TASK
from loadloom.settings import TARGET
from loadloom.sources.scratch import materialize


def unpack_models(models: pa.Table) -> list[dict]:
    """Convert stored models to dicts. Layers are zero-copy Arrow views, avoiding a Python float per weight."""
    unpacked = models.drop_columns("layers").to_pylist()
    for model, layers in zip(unpacked, models["layers"], strict=True):
        model["layers"] = [
            {
                name: param.values.to_numpy()
                for name, param in layer.items()
                if param.is_valid
            }
            for layer in layers.values or []
        ]
    return unpacked


def standardize_columns(
    table: pa.Table, model: dict, columns: Sequence[str]
) -> np.ndarray:
    """Return z-scores from the model's scalers, with one matrix row per column. Nulls become NaN."""
    scalers = dict(model["scalers"])
    z_scores = np.empty((len(columns), table.num_rows))
    for column_scores, name in zip(z_scores, columns, strict=True):
        column_scores[:] = (table[name].to_numpy() - scalers[name]["center"]) / scalers[
            name
        ]["scale"]
    return z_scores


def sum_squared_errors(table: pa.Table, model: dict) -> float:
    """Return the model's sum of squared errors in standardized units. Rows must have no missing values."""
    z_scores = standardize_columns(table, model, [*model["feature_names"], TARGET])
    errors = predict(model["layers"], z_scores[:-1]) - z_scores[-1]
    return errors @ errors


def _cogroup_shards(
    df: DataFrame, models_df: DataFrame, rows_per_shard: int
) -> PandasCogroupedOps:
    """Cogroup each series' rows with its models, in shards of up to roughly `rows_per_shard` rows."""
    models_df = models_df.select(
        "series", "candidate", "feature_names", "scalers", "layers"
    )
    shard_counts_df = df.groupBy("series").agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    large_series_df = shard_counts_df.where(col("_shards") > 1)
    if large_series_df.isEmpty():
        return cogroup(df, models_df, ["series"])
    large_series_df = materialize(large_series_df)
    num_shards = coalesce("_shards", lit(1))
    # Hash the whole row, because with multiple scenarios a series has many rows per timestamp.
    shard_id = pmod(xxhash64(*df.columns), num_shards).alias("_shard")
    all_shard_ids = explode(sequence(lit(0), num_shards - 1)).alias("_shard")
    sharded_df = df.join(large_series_df, "series", "left").select(
        *df.columns, shard_id
    )
    replicated_df = models_df.join(large_series_df, "series", "left").select(
        *models_df.columns, all_shard_ids
    )
    return cogroup(sharded_df, replicated_df, ["series", "_shard"])


def _apply_models(
    df: DataFrame,
    models_df: DataFrame,
    shard_fn: Callable[[pa.Table, dict], dict],
    schema: StructType,
    rows_per_shard: int,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Call `shard_fn` for every shard and model of a series, and concatenate the results."""
    arrow_schema = to_arrow_schema(schema)

    def process_shard(shard: pa.Table, shard_models: pa.Table) -> pa.Table:
        results = (
            [shard_fn(shard, model) for model in unpack_models(shard_models)]
            if shard.num_rows
            else []
        )
        if keep_unmatched and not results:
            nulls = pa.nulls(shard.num_rows)
            results = [
                {
                    name: shard[name] if name in shard.column_names else nulls
                    for name in schema.names
                }
            ]
        tables = [
            pa.table(columns).select(schema.names).cast(arrow_schema)
            for columns in results
        ]
        return pa.concat_tables(tables or [arrow_schema.empty_table()])

    return _cogroup_shards(df, models_df, rows_per_shard).applyInArrow(
        process_shard, schema
    )


def score_series_models(
    df: DataFrame,
    models_df: DataFrame,
    keep_cols: Sequence[str] = ("date_utc",),
    rows_per_shard: int = ROWS_PER_TASK,
) -> DataFrame:
    """Predict the residual for each row of unscaled features, in the target's original units.

    Returns:
        `series`, `keep_cols` and `predicted`, which is null if the model or any of its features is missing.
    """
    passthrough_cols = ["series", *keep_cols]

    def predict_shard(shard: pa.Table, model: dict) -> dict:
        target_scaler = dict(model["scalers"])[TARGET]
        outputs = predict(
            model["layers"], standardize_columns(shard, model, model["feature_names"])
        )
        predicted = pa.array(
            outputs * target_scaler["scale"] + target_scaler["center"], from_pandas=True
        )
        return {
            **{name: shard[name] for name in passthrough_cols},
            "predicted": predicted,
        }

    schema = df.select(*passthrough_cols).schema.toNullable().add("predicted", "double")
    return _apply_models(
        df, models_df, predict_shard, schema, rows_per_shard, keep_unmatched=True
    )


def compute_model_errors(
    df: DataFrame, models_df: DataFrame, rows_per_shard: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute `mse` in standardized units over `n_rows` complete rows, per series and candidate."""

    def compute_shard_errors(shard: pa.Table, model: dict) -> dict:
        totals = {"n_rows": shard.num_rows, "squares": sum_squared_errors(shard, model)}
        return {
            name: [value]
            for name, value in (model | totals).items()
            if name in schema.names
        }

    schema = StructType.fromDDL(
        "series string, candidate int, n_rows bigint, squares double"
    )
    return (
        _apply_models(df, models_df, compute_shard_errors, schema, rows_per_shard)
        .groupBy("series", "candidate")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("squares") / F.sum("n_rows")).alias("mse"),
        )
    )


def compute_feature_importance(
    df: DataFrame, models_df: DataFrame, rows_per_shard: int = ROWS_PER_TASK
) -> DataFrame:
    """Set each feature to its mean and return the prediction's absolute `mean_change` and `max_change` per series."""

    def ablate_features(shard: pa.Table, model: dict) -> dict:
        feature_names = model["feature_names"]
        target_scale = dict(model["scalers"])[TARGET]["scale"]
        inputs = standardize_columns(shard, model, feature_names)
        base_predictions = predict(model["layers"], inputs)
        changes = np.empty_like(inputs)
        for feature, change in zip(inputs, changes, strict=True):
            original = feature.copy()
            feature[:] = 0
            change[:] = (
                np.abs(predict(model["layers"], inputs) - base_predictions)
                * target_scale
            )
            feature[:] = original
        return {
            "series": [model["series"]] * len(feature_names),
            "feature_name": feature_names,
            "n_rows": [shard.num_rows] * len(feature_names),
            "total": changes.sum(axis=1),
            "largest": changes.max(axis=1),
        }

    schema = StructType.fromDDL(
        "series string, feature_name string, n_rows bigint, total double, largest double"
    )
    return (
        _apply_models(df, models_df, ablate_features, schema, rows_per_shard)
        .groupBy("series", "feature_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total") / F.sum("n_rows")).alias("mean_change"),
            F.max("largest").alias("max_change"),
        )
    )
